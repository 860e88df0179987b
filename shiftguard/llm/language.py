"""Label the language of every word with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its character n-grams and its entry in a lexicon of frequent words.
Learned transition scores link adjacent words, so a word shared by several languages is resolved from context and
code-switched text is segmented into spans. Language labels are only available per document, so the CRF is trained on
synthetic sequences spliced from passages of different documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from shiftguard.llm.arrays import (
    ODD_MULTIPLIER,
    find_equal_runs,
    from_binary_array,
    lengths_to_segment_ids,
    concat_ranges,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from shiftguard.llm.chain import (
    compute_beliefs,
    iter_chunked_beliefs,
    scores_to_factors,
    compute_marginals,
)
from shiftguard.llm.sampling import sample_per_label
from shiftguard.llm.texts import (
    BLOCK_BYTES,
    MARK,
    TextBlock,
    apply_blockwise,
    code_points,
    sanitize_utf8,
    with_struct_fields,
)

UNDETERMINED = "und"

_HASH_BITS = 16
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_WORDS, _LEXICON_MIN_COUNT = 20_000, 3
# Match up to 400 characters ending at a word boundary, or at any character if the text has no spaces.
_PASSAGE_PATTERN = r"(?s).{1,400}(?!\S)|.{1,400}"
_WORD_DELIMITER_PATTERN = r"[^\p{L}\p{M}]|\Z"
_MEAN_PIECE_WORDS, _CHAIN_WORDS = 25, 50
_EPOCHS = 50
_STEP = 0.15
_MOMENTUM = 0.8
_RIDGE = 1.0
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<lang: string, start: long, end: long>>>"


class _TokenizedTexts(NamedTuple):
    """Lower-cased words of a batch of texts, stored as indexes into ``distinct`` with their byte ranges in ``block``."""

    block: TextBlock
    distinct: pa.Array
    indexes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    """Split texts into words: runs of letters and combining marks that contain at least one letter."""
    block = TextBlock.of(pc.utf8_lower(texts))
    char_classes = block.kinds()
    starts, ends, _ = block.runs(char_classes <= MARK)
    encoded = (
        to_binary_array(block.data[char_classes <= MARK], ends - starts)
        .view(pa.string())
        .dictionary_encode()
    )
    mark_positions = np.flatnonzero(char_classes == MARK)
    has_letter = (
        np.searchsorted(mark_positions, ends) - np.searchsorted(mark_positions, starts)
        < ends - starts
    )
    indexes = encoded.indices.to_numpy()[has_letter]
    starts = starts[has_letter]
    ends = ends[has_letter]
    return _TokenizedTexts(
        block, encoded.dictionary, indexes, starts, ends, block.count_per_text(starts)
    )


def _extract_features(
    words: pa.Array, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, feature id) pairs. Hashed n-grams and affixes take the lower ids, followed by lexicon entries."""
    chars = code_points(
        from_binary_array(pc.binary_join_element_wise("^", words, "$", ""), np.uint8)[0]
    )
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    char_to_word = lengths_to_segment_ids(lengths)
    char_pos = concat_ranges(0, lengths)
    chars_left = lengths[char_to_word] - char_pos
    chars = np.append(chars, np.zeros(_LONGEST_AFFIX, np.uint32))
    lexicon_idx = pc.index_in(words, lexicon).fill_null(-1).to_numpy()
    word_idx = [np.flatnonzero(lexicon_idx >= 0)]
    features = [lexicon_idx[lexicon_idx >= 0] + (1 << _HASH_BITS)]
    hashes = np.ones(len(char_to_word), np.uint64)
    for size in range(1, _LONGEST_AFFIX + 2):
        hashes = (
            hashes + chars[size - 1 : size - 1 + len(char_to_word)]
        ) * ODD_MULTIPLIER
        ngram_starts = np.flatnonzero(
            (chars_left >= size)
            & ((size <= _LONGEST_NGRAM) | (char_pos == 0) | (chars_left == size))
        )
        word_idx.append(char_to_word[ngram_starts])
        features.append(hashes[ngram_starts] >> np.uint64(64 - _HASH_BITS))
    return np.concatenate(word_idx), np.concatenate(
        features, dtype=np.int64, casting="unsafe"
    )


def _score_words(
    weights: np.ndarray, numbers: np.ndarray, features: np.ndarray, n_words: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(numbers, row[features], n_words) for row in weights], axis=1
    )


class _LanguagePrediction(NamedTuple):
    """Expected ``bytes`` per text and language, and a ``spans`` array with rows for text, language, start and end."""

    bytes: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(
        cls, words: _TokenizedTexts, probs: np.ndarray, char_offset: int = 0
    ) -> _LanguagePrediction:
        """Aggregate per-word language probabilities. Each text starts at the code point ``char_offset``."""
        doc_idx = lengths_to_segment_ids(words.counts)
        best_langs = probs.argmax(axis=1)
        word_bytes = words.ends - words.starts
        expected_bytes = np.stack(
            [
                np.bincount(doc_idx, column * word_bytes, len(words.counts))
                for column in probs.T
            ],
            axis=1,
        )
        run_starts, lengths = find_equal_runs(doc_idx, best_langs)
        continuation_bytes = np.flatnonzero(words.block.data >> 6 == 2)
        byte_pos = np.stack(
            (
                words.block.offsets[doc_idx[run_starts]],
                words.starts[run_starts],
                words.ends[run_starts + lengths - 1],
            )
        )
        char_pos = byte_pos - np.searchsorted(continuation_bytes, byte_pos)
        return cls(
            expected_bytes,
            np.vstack(
                (
                    doc_idx[run_starts],
                    best_langs[run_starts],
                    char_pos[1:] - char_pos[0] + char_offset,
                )
            ),
        )


def _chunk_boundaries(text: str, chunk_chars: int) -> list[int]:
    """Return offsets that split ``text`` into chunks of about ``chunk_chars`` code points without splitting a word."""
    boundaries = [0]
    while len(boundaries) == 1 or boundaries[-1] < len(text):
        boundaries.append(
            regex.search(
                _WORD_DELIMITER_PATTERN, text, pos=boundaries[-1] + chunk_chars
            ).start()
        )
    return boundaries


@dataclass(frozen=True)
class LanguageCRF:
    """A fitted CRF with one row of feature ``weights`` per language and a score for each transition."""

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @property
    def block_bytes(self) -> int:
        """Bytes of text labelled per batch. Memory scales with words times languages, so more languages mean smaller batches."""
        return min(BLOCK_BYTES, 4 * BLOCK_BYTES // len(self.languages))

    def _factors(self, words: _TokenizedTexts) -> np.ndarray:
        scores = _score_words(
            self.weights,
            *_extract_features(words.distinct, self.lexicon),
            len(words.distinct),
        )
        return scores_to_factors(scores).take(words.indexes, axis=0)

    def _read_together(self, texts: pa.Array) -> _LanguagePrediction:
        words = _tokenize(texts)
        return _LanguagePrediction.of(
            words, compute_beliefs(self._factors(words), words.counts, self.transitions)
        )

    def _read_in_pieces(self, text: str) -> _LanguagePrediction:
        """Compute the :meth:`_read_together` result for one text, keeping only one block of words in memory at a time."""
        boundaries = _chunk_boundaries(text, self.block_bytes // 4)

        @lru_cache(maxsize=1)
        def tokenize_chunk(i: int) -> _TokenizedTexts:
            return _tokenize(pa.array([text[boundaries[i] : boundaries[i + 1]]]))

        chunk_probs = iter_chunked_beliefs(
            lambda i: self._factors(tokenize_chunk(i)),
            len(boundaries) - 1,
            self.transitions,
        )
        predictions = [
            _LanguagePrediction.of(tokenize_chunk(i), probs, boundaries[i])
            for i, probs in enumerate(chunk_probs)
        ]
        spans = np.hstack([prediction.spans for prediction in predictions])
        run_starts, lengths = find_equal_runs(spans[1])
        merged_spans = np.vstack(
            (spans[:3, run_starts], spans[3, run_starts + lengths - 1])
        )
        return _LanguagePrediction(
            sum(prediction.bytes for prediction in predictions), merged_spans
        )

    def label(self, texts: pa.Array) -> pa.Array:
        """Return one struct per text, with the fields described in :func:`identify_languages`.

        A batch of several texts should fit in :attr:`block_bytes`; a single text may have any length.
        """
        prediction = (
            self._read_in_pieces(texts[0].as_py() or "")
            if len(texts) == 1
            else self._read_together(texts)
        )
        lang_names, (doc_idx, lang_idx, starts, ends) = (
            pa.array([*self.languages, UNDETERMINED]),
            prediction.spans,
        )
        n_spans = np.bincount(doc_idx, minlength=len(texts))
        predicted_langs = lang_names.take(
            np.where(n_spans > 0, prediction.bytes.argmax(axis=1), len(self.languages))
        )
        score = prediction.bytes.max(axis=1) / np.maximum(
            prediction.bytes.sum(axis=1), 1
        )
        return to_struct_array(
            lang_pred=predicted_langs,
            score=pc.if_else(pc.equal(predicted_langs, UNDETERMINED), 0.0, score),
            spans=to_list_array(
                to_struct_array(lang=lang_names.take(lang_idx), start=starts, end=ends),
                n_spans,
            ),
        )


def _splice_passages(counts: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle random passage segments into training sequences, and return the word order and sequence lengths."""
    rng = np.random.default_rng(seed)
    n_words = counts.sum()
    starts, lengths = find_equal_runs(
        lengths_to_segment_ids(counts),
        np.cumsum(rng.random(n_words) < 1 / _MEAN_PIECE_WORDS),
    )
    shuffled = rng.permutation(len(starts))
    return concat_ranges(starts[shuffled], lengths[shuffled]), np.bincount(
        np.arange(n_words) // _CHAIN_WORDS
    )


def _train_crf(passages: pa.Array, labels: list[str], seed: int) -> LanguageCRF:
    """Maximize the L2-regularized conditional likelihood using AdaGrad with momentum and linear learning rate decay."""
    languages = sorted(set(labels)) or [UNDETERMINED]
    words = _tokenize(passages)
    word_freqs = np.bincount(words.indexes, minlength=len(words.distinct))
    top_words = np.argsort(-word_freqs, kind="stable")[:_LEXICON_WORDS]
    lexicon = words.distinct.take(
        top_words[word_freqs[top_words] >= _LEXICON_MIN_COUNT]
    )
    word_idx, features = _extract_features(words.distinct, lexicon)

    order, lengths = _splice_passages(words.counts, seed)
    targets = np.repeat(
        np.array([languages.index(label) for label in labels], np.int64), words.counts
    )[order]
    token_ids = words.indexes[order]
    transition_ends = np.flatnonzero(concat_ranges(0, lengths))
    observed_counts = np.zeros((len(languages), len(languages)))
    np.add.at(
        observed_counts, (targets[transition_ends - 1], targets[transition_ends]), 1
    )

    weights = np.zeros((len(languages), (1 << _HASH_BITS) + len(lexicon)), np.float32)
    transitions = np.zeros_like(observed_counts)
    optimizer_states = [
        (params, np.zeros_like(params), np.ones_like(params))
        for params in (weights, transitions)
    ]
    for learning_rate in np.linspace(_STEP, 0, _EPOCHS, endpoint=False):
        factors = scores_to_factors(
            _score_words(weights, word_idx, features, len(word_freqs))
        )
        residuals, expected_counts = compute_marginals(
            factors.take(token_ids, axis=0), lengths, transitions
        )
        residuals[np.arange(len(targets)), targets] -= 1
        word_residuals = (
            np.bincount(token_ids, column, len(word_freqs)) for column in residuals.T
        )
        weight_grads = np.stack(
            [
                np.bincount(features, column[word_idx], weights.shape[1])
                for column in word_residuals
            ]
        )
        for (params, velocity, sum_sq_grads), loss_grad in zip(
            optimizer_states, (weight_grads, expected_counts - observed_counts)
        ):
            gradient = loss_grad + _RIDGE * params
            sum_sq_grads += gradient**2
            velocity[:] = _MOMENTUM * velocity + gradient / np.sqrt(sum_sq_grads)
            params -= learning_rate * velocity
    return LanguageCRF(languages, lexicon, weights, transitions)


def fit_language_crf(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    max_passages: int = 2000,
    seed: int = 0,
) -> LanguageCRF:
    """Fit a CRF on at most ``max_passages`` passages of up to 400 characters, sampled evenly across languages.

    Whole texts are split into passages, so every part of a text is equally likely to be sampled. Rows with no language
    or no letters are ignored. If no rows remain, the model labels every text ``und``.
    """
    passages = explode(
        regexp_extract_all(sanitize_utf8(docs[text_col]), lit(_PASSAGE_PATTERN), 0)
    )
    examples_df = docs.select(
        docs[lang_col].cast("string").alias("label"), passages.alias("passage")
    )
    sample = sample_per_label(
        examples_df.filter(col("passage").rlike(r"\p{L}")), max_passages, seed
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("place", "ascending")])
    return _train_crf(
        sample["passage"].combine_chunks(), sample["label"].to_pylist(), seed
    )


def identify_languages(
    docs: DataFrame, model: LanguageCRF, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns to ``docs``, replacing existing columns with those names.

    ``lang_pred`` is the language with the largest expected share of the words' bytes, and ``score`` is that share.
    ``spans`` lists the runs of words with the same most likely language, as end-exclusive code point offsets. A null
    text, or one with no letters, is labelled ``und`` with score 0 and no spans. Ties are broken by language name. Rows
    are labelled independently, so duplicate rows get the same result and empty input gives empty output. Very long
    texts are processed in chunks with message passing between them, which is equivalent to inference on the full
    sequence.
    """
    return with_struct_fields(
        docs,
        apply_blockwise(
            model.label,
            _PREDICTION_SCHEMA,
            sanitize_utf8(docs[text_col]),
            model.block_bytes,
        ),
    )
