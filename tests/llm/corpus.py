"""Helpers for building synthetic test documents. No real text is used."""

import random

from shiftguard.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "bucket",
    "digit",
    "chunk",
    "score",
    "kept",
    "n_items",
    "result",
    "spans",
    "label",
    "a.b",
)


def generate_text(
    seed, n_words, syllables="th er on an re he in ed nd ha at en es of or"
):
    """Generate random pseudo-words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text, positions, replacement="zzz"):
    """Return ``text`` with the words at ``positions`` replaced by ``replacement``."""
    return " ".join(
        replacement if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def make_documents_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame with up to three partitions and an extra column for each of ``CONFLICTING_COLUMNS``."""
    docs = create_local_df(spark, rows, schema).coalesce(3)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sorted_rows(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def jaccard_similarity(left_text, right_text, width=5):
    """Return the Jaccard similarity of two texts' word shingles. A text under ``width`` words is one shingle."""
    tokenized = [text.encode().lower().split() for text in (left_text, right_text)]
    left, right = (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        for words in tokenized
    )
    return len(left & right) / len(left | right)
