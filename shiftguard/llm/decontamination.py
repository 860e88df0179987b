"""Find benchmark passages in training documents, even if some of their words were replaced.

A *spaced seed* hashes the words at the 1 positions of a mask and ignores those at the 0 positions. Documents are joined
to benchmark items on their seeds, and the words around each hit are compared to verify the overlap. A bounded-size
Bloom filter drops non-matching seeds before the join, with no false negatives. A seed shared by many items, such as a
common question stem, is extended with rare context words so that a document joins only to likely candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftguard.llm.arrays import (
    ODD_MULTIPLIER,
    hash_slices,
    lengths_to_segment_ids,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from shiftguard.llm.texts import DIGIT, TextBlock, apply_blockwise, sanitize_utf8
from shiftguard.operators.joins import lookup_join, salted_join
from shiftguard.runtime import materialize

_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 32)
_COMMON_SEED_USES = 16
_SEEDS_SCHEMA = (
    "array<struct<seed: long, place: long, n_words: long, context: array<int>>>"
)


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if, when aligned, at least ``min_matches`` of ``window`` consecutive words match.

    The ``masks`` must detect every such window, which is validated on construction. An item shorter than the window must
    match in the same proportion of its words and in at least ``min_evidence`` of them (all of them if it has fewer). An
    item with fewer than ``min_embedded`` words is treated as a common phrase and overlaps only a document that consists
    of exactly those words.
    """

    window: int = 16
    min_matches: int = 13
    masks: tuple[str, ...] = ("11101011", "11001000111")
    min_evidence: int = 8
    min_embedded: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.min_matches <= self.window < 32:
            raise ValueError(
                "A window has fewer than 32 words, and at least min_matches"
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_bits in combinations(
            [1 << position for position in range(self.window)],
            self.window - self.min_matches,
        ):
            if all(mask & sum(mismatch_bits) for mask in shifted_masks):
                raise ValueError("These masks would miss some overlaps")

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    def matches_needed(self, n_words: int) -> int:
        """Return the number of matching words a window needs for an item of ``n_words`` words."""
        scaled_matches = -(-n_words * self.min_matches // self.window)
        return min(max(scaled_matches, self.min_evidence), n_words, self.min_matches)

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return masks that detect every overlap with an item of ``n_words`` words.

        A short item that allows k mismatches is split into k + 2 segments, so at least two segments match exactly.
        """
        if n_words >= self.window:
            return self.masks
        max_mismatches = n_words - self.matches_needed(n_words)
        if not (segment_len := max_mismatches and n_words // (max_mismatches + 2)):
            return ("1" * (n_words // (max_mismatches + 1)),)
        return tuple(
            "1" * segment_len + "0" * segment_len * gap + "1" * segment_len
            for gap in range(max_mismatches + 1)
        )


def _extract_block_seeds(
    texts: pa.Array,
    rule: OverlapRule,
    lengths: Collection[int],
    bloom: np.ndarray | None,
) -> pa.Array:
    """Return each text's seeds with 32-bit hashes of their context words, using 0 for positions outside the text.

    Documents use the masks for all item ``lengths`` and keep only the seeds that pass the Bloom filter. Benchmark items
    (``bloom=None``) use only the masks for their own length.
    """
    block = TextBlock.of(pc.utf8_lower(texts))
    starts, ends, word_counts = block.words(block.kinds() <= DIGIT)
    word_hashes = hash_slices(block.data, starts, ends)
    text_idx = lengths_to_segment_ids(word_counts)
    positions = concat_ranges(0, word_counts)
    padded = np.append(word_hashes, np.zeros(rule.window, np.uint64))
    words_left = word_counts[text_idx] - positions
    hits, seeds = [], []
    for mask in sorted({mask for length in lengths for mask in rule.masks_for(length)}):
        hashes = np.full(len(word_hashes), int(mask, 2), np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            hashes *= ODD_MULTIPLIER
            hashes += padded[offset : offset + len(word_hashes)]
        hashes = hashes.view(np.int64)
        candidates = np.flatnonzero(words_left >= len(mask))
        if bloom is None:
            item_lengths = [
                length for length in lengths if mask in rule.masks_for(length)
            ]
            candidates = candidates[
                np.isin(
                    word_counts.clip(max=rule.window)[text_idx[candidates]],
                    item_lengths,
                )
            ]
        for shift in _PROBE_SHIFTS if bloom is not None else ():
            bits = hashes[candidates] >> shift & (64 * len(bloom) - 1)
            candidates = candidates[bloom[bits >> 6] >> (bits & 63) & 1 == 1]
        hits.append(candidates)
        seeds.append(hashes[candidates])
    order = np.argsort(np.concatenate(hits), kind="stable")
    hits, seeds = np.concatenate(hits)[order], np.concatenate(seeds)[order]

    short_hashes = (padded >> np.uint64(32)).astype(np.int32) | 1
    offsets = range(-rule.lead, rule.window)
    context_hashes = [
        short_hashes[hits + offset]
        * ((positions[hits] + offset >= 0) & (offset < words_left[hits]))
        for offset in offsets
    ]
    context = to_list_array(
        np.stack(context_hashes, axis=1).ravel(), np.full(len(hits), len(offsets))
    )
    seed_structs = to_struct_array(
        seed=seeds,
        place=positions[hits],
        n_words=word_counts[text_idx[hits]],
        context=context,
    )
    return to_list_array(
        seed_structs, np.bincount(text_idx[hits], minlength=len(texts))
    )


def _extract_seeds(
    df: DataFrame, key: Column, text: Column, kernel: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    seeds = apply_blockwise(kernel, _SEEDS_SCHEMA, sanitize_utf8(text))
    return materialize(
        df.select(key.alias("key"), seeds.alias("seeds")).select("key", inline("seeds"))
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MiB over the ``seed`` column."""
    n_bits = min(_FILTER_BITS_PER_SEED << seeds.count().bit_length(), _MAX_FILTER_BITS)
    bits = seeds.select(
        explode(
            array(
                *(shiftright("seed", s).bitwiseAND(n_bits - 1) for s in _PROBE_SHIFTS)
            )
        )
    )
    filter_words = (
        bits.groupBy(expr("col div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(col % 64)))"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[filter_words[0].to_numpy()] = filter_words[1].to_numpy()
    return bloom


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a composite key from the id and a text hash, to distinguish rows with duplicate or null ids."""
    return struct(docs[id_col].alias("id"), xxhash64(docs[text_col]).alias("digest"))


def _required_matches(n_words: Column, rule: OverlapRule) -> Column:
    by_length = lit(list(map(rule.matches_needed, range(rule.window + 1))))
    return by_length[least(n_words, lit(rule.window)).cast("int")]


def _extend_item_seeds(item_seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Rehash each seed with each of the rarest words in every window that contains it.

    Each window contributes one more word than the allowed mismatches, so an overlapping window matches at least one.
    """
    join_keys = ["seed", "step", "word"]
    context_words = item_seeds.distinct().select(
        "*", posexplode("context").alias("step", "word")
    )
    word_counts = (
        context_words.groupBy(*join_keys)
        .agg(count_if(col("word") != 0).alias("uses"))
        .hint("merge")
    )
    offsets_by_rarity = sort_array(collect_list(struct("uses", "step")))["step"].alias(
        "steps"
    )
    n_rarest = rule.window + 1 - _required_matches(col("n_words"), rule)

    def select_rarest_offsets(start: int) -> Column:
        return F.slice(
            F.filter(
                "steps", lambda offset: offset.between(start, start + rule.window - 1)
            ),
            1,
            n_rarest,
        )

    offset = col("step")
    word = col("context")[col("step")]
    return (
        salted_join(context_words, word_counts, join_keys)
        .groupBy(*item_seeds.columns)
        .agg(offsets_by_rarity)
        .withColumn(
            "step",
            explode(
                array_distinct(
                    concat(*map(select_rarest_offsets, range(rule.lead + 1)))
                )
            ),
        )
        .filter(word != 0)
        .withColumn("seed", xxhash64("seed", offset, word))
        .select(*item_seeds.columns)
    )


def _extend_common_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Replace seeds shared by many items with extended seeds on both sides of the join. No overlap is lost."""
    counts = item_seeds.groupBy("seed").agg(
        (count("*") > _COMMON_SEED_USES).alias("is_common")
    )
    if (common_seeds := materialize(counts.filter("is_common"))).isEmpty():
        return item_seeds, doc_seeds
    rare_rows, common_rows = (
        lookup_join(item_seeds, common_seeds, ["seed"], how)
        for how in ("left_anti", "left_semi")
    )
    extended_seeds = transform(
        "context", lambda word, offset: xxhash64("seed", offset, word)
    )
    seeds = explode(when(col("is_common"), extended_seeds).otherwise(array("seed")))
    doc_seeds = lookup_join(doc_seeds, common_seeds, ["seed"], "left").withColumn(
        "seed", seeds
    )
    return rare_rows.unionByName(_extend_item_seeds(common_rows, rule)), doc_seeds


def find_seed_hits(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, id_col: str, text_col: str
) -> DataFrame:
    """Return the positions where a document and a benchmark ``item`` share a seed, with the context words of both."""
    item_kernel = partial(
        _extract_block_seeds, rule=rule, lengths=range(1, rule.window + 1), bloom=None
    )
    item_seeds = _extract_seeds(
        benchmark, benchmark["item_id"], benchmark["text"], item_kernel
    )
    lengths = {
        rule.window,
        *item_seeds.agg(collect_set(least("n_words", lit(rule.window)))).first()[0],
    }
    doc_kernel = partial(
        _extract_block_seeds,
        rule=rule,
        lengths=lengths,
        bloom=_build_bloom_filter(item_seeds),
    )
    doc_seeds = _extract_seeds(
        docs, _row_key(docs, id_col, text_col), docs[text_col], doc_kernel
    )
    item_seeds, doc_seeds = _extend_common_seeds(item_seeds, doc_seeds, rule)
    # Avoid a broadcast join: Spark would estimate the size from the texts, but the seeds are about 100x larger.
    items_by_seed = item_seeds.select(
        "seed", struct("key", "n_words", "context").alias("item")
    ).hint("merge")
    return salted_join(doc_seeds, items_by_seed, ["seed"])


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, id_col: str, text_col: str
) -> DataFrame:
    doc_context = col("context")
    item_context = col("item.context")
    match_bits = sum(
        when(
            (doc_context[i] == item_context[i]) & (doc_context[i] != 0),
            lit(1 << i).cast("long"),
        ).otherwise(0)
        for i in range(rule.lead + rule.window)
    )
    window_masks = [((1 << rule.window) - 1) << shift for shift in range(rule.lead + 1)]
    matches = array_max(
        array(*(bit_count(col("agreeing").bitwiseAND(mask)) for mask in window_masks))
    )
    item_length = col("item.n_words")
    # Exploding a single-element array stops the filter from recomputing the bitmask for every window.
    return (
        find_seed_hits(docs, benchmark, rule, id_col, text_col)
        .filter((item_length >= rule.min_embedded) | (item_length == col("n_words")))
        .withColumn("agreeing", explode(array(match_bits)))
        .filter(matches >= _required_matches(item_length, rule))
        .groupBy("key", col("item.key").alias("item_id"))
        .agg(
            F.max(
                struct(matches.alias("matches"), (-col("place")).alias("earliness"))
            ).alias("best")
        )
        .select(
            "key", "item_id", "best.matches", (-col("best.earliness")).alias("word")
        )
    )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the overlapping (``doc_id``, ``item_id``) pairs between ``docs`` and ``benchmark`` (item_id, text).

    ``matches`` is the highest number of matching words in any window, and ``word`` is the zero-based position in the
    document of the first seed with that count. Words are runs of letters and digits, so case, punctuation and spacing
    are ignored. In scripts without spaces, each character is a word. Null texts and texts without words never overlap,
    on either side; :func:`find_unmatchable_items` lists such items.
    """
    overlaps = _find_overlaps(docs, benchmark, rule, id_col, text_col)
    return overlaps.select(col("key.id").alias("doc_id"), "item_id", "matches", "word")


def find_unmatchable_items(benchmark: DataFrame) -> DataFrame:
    """Return the rows of ``benchmark`` that contain no words and so cannot overlap any document."""
    return benchmark.filter(~sanitize_utf8("text").rlike(r"[\p{L}\p{M}\p{N}]"))


def _count_overlapping_items(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, id_col: str, text_col: str
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct with ``n_items``, the number of items it overlaps."""
    counts = materialize(
        _find_overlaps(docs, benchmark, rule, id_col, text_col).groupBy("key").count()
    )
    rows = docs.select(
        _row_key(docs, id_col, text_col).alias("key"), struct("*").alias("row")
    )
    return lookup_join(rows, counts, ["key"], "left").select(
        "row", coalesce("count", lit(0)).alias("n_items")
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_items``, the row's match count from :func:`find_benchmark_overlaps`, and a ``contaminated`` flag.

    Each row is evaluated on its own full text, even if its id is null or duplicated. Duplicate items count once, and
    either table may be empty. Existing columns with either output name are replaced.
    """
    added_columns = ("contaminated", "n_items")
    passthrough = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    with_counts = _count_overlapping_items(docs, benchmark, rule, id_col, text_col)
    return with_counts.select(
        *passthrough, (col("n_items") > 0).alias("contaminated"), "n_items"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`mark_contaminated` would flag, leaving the rest unchanged."""
    return (
        _count_overlapping_items(docs, benchmark, rule, id_col, text_col)
        .filter(col("n_items") == 0)
        .select("row.*")
    )
