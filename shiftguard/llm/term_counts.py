"""Compute term frequencies per language and source, tokenizing each distinct text only once.

Identical texts within a language are deduplicated into one row with a copy count per source. These counts weight the
text's term counts and document frequencies, so a text with a million copies costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    count,
    sha2,
    struct,
    unhex,
)

from shiftguard.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_binary_array,
)
from shiftguard.llm.texts import ASCII_LOWER_CASE, BLOCK_BYTES, TextBlock, block_slices

_IS_TERM_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalpha() for byte in range(256)]
)
_COUNT_KEY = ("lang", "term", "source")
_PARTIAL_COUNTS_SCHEMA = (
    "lang string, term binary, source string, n long, n_documents long"
)
_MAX_HELD_ROWS = 1 << 20
_ROWS_PER_BATCH = 1 << 16


def collapse_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate to one row per ``lang`` and ``text``, with per-source counts in ``copies``.

    ``docs`` must have non-null lang, source and text columns. Texts are compared by SHA-256. Both aggregations combine
    duplicates map-side before the shuffle, and leave texts and counts co-partitioned.
    """
    hashed_docs = docs.withColumn("digest", unhex(sha2("text", 256)))
    join_keys = ["lang", "digest"]
    texts = hashed_docs.groupBy(*join_keys).agg(any_value("text").alias("text"))
    source_counts = hashed_docs.groupBy(*join_keys, "source").agg(count("*").alias("n"))
    copies = source_counts.groupBy(*join_keys).agg(
        collect_list(struct("source", "n")).alias("copies")
    )
    return texts.join(copies.hint("merge"), join_keys).drop("digest")


def _sum_by(counts: pa.Table, key: Sequence[str]) -> pa.Table:
    sums = counts.group_by(key, use_threads=False).aggregate(
        [("n", "sum"), ("n_documents", "sum")]
    )
    return sums.rename_columns({"n_sum": "n", "n_documents_sum": "n_documents"})


def _count_block(rows: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield weighted term counts for a block of deduplicated texts.

    Each text produces one count per (term, source) pair. For a long text shared by many sources these may not fit in
    memory, so they are yielded as tables of bounded size.
    """
    block = TextBlock.of(rows["text"])
    term_mask = _IS_TERM_BYTE[block.data]
    starts, ends, tokens_per_text = block.runs(term_mask)
    tokens = to_binary_array(
        ASCII_LOWER_CASE[block.data[term_mask]], ends - starts
    ).dictionary_encode()
    n_terms = max(len(tokens.dictionary), 1)
    pair_keys, term_freqs = np.unique_counts(
        lengths_to_segment_ids(tokens_per_text) * n_terms + tokens.indices.to_numpy()
    )
    text_ids, term_ids = np.divmod(pair_keys, n_terms)

    copies = rows["copies"].flatten()
    sources_per_text = pc.list_value_length(rows["copies"]).to_numpy()
    langs = rows["lang"].dictionary_encode()
    sources = copies.field("source").dictionary_encode()
    n_sources = len(sources.dictionary)
    group_ids = (
        np.repeat(langs.indices.to_numpy(), sources_per_text) * np.int64(n_sources)
        + sources.indices.to_numpy()
    )

    repeats = sources_per_text[text_ids]
    weights = copies.field("n").to_numpy()
    for start, length in zip(
        *find_equal_runs(lengths_to_offsets(repeats)[:-1] // _MAX_HELD_ROWS)
    ):
        span = slice(start, start + length)
        copy_idx = concat_ranges(
            lengths_to_offsets(sources_per_text)[text_ids[span]], repeats[span]
        )
        keys = group_ids[copy_idx] * n_terms + np.repeat(term_ids[span], repeats[span])
        counts = {
            "cell": keys,
            "n": np.repeat(term_freqs[span], repeats[span]) * weights[copy_idx],
            "n_documents": weights[copy_idx],
        }
        sums = _sum_by(pa.table(counts), ["cell"])
        agg_group_ids, agg_term_ids = np.divmod(sums["cell"].to_numpy(), n_terms)
        lang_ids, source_ids = np.divmod(agg_group_ids, n_sources)
        key_cols = [
            langs.dictionary.take(lang_ids),
            tokens.dictionary.take(agg_term_ids),
            sources.dictionary.take(source_ids),
        ]
        yield pa.table(
            [*key_cols, sums["n"], sums["n_documents"]],
            [*_COUNT_KEY, "n", "n_documents"],
        )


def _merge_counts(partial_counts: Sequence[pa.Table]) -> list[pa.RecordBatch]:
    """Sum partial counts, keeping each term's rows adjacent to improve shuffle compression."""
    sums = _sum_by(pa.concat_tables(partial_counts), _COUNT_KEY)
    terms = sums["term"].combine_chunks().dictionary_encode()
    return sums.take(pc.sort_indices(terms.indices)).to_batches(_ROWS_PER_BATCH)


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.Table] = []
    blocks = (
        batch[span]
        for batch in batches
        for span in block_slices(batch["text"], BLOCK_BYTES)
    )
    for counts in chain.from_iterable(map(_count_block, blocks)):
        buffered.append(counts)
        if sum(map(len, buffered)) >= _MAX_HELD_ROWS:
            yield from _merge_counts(buffered)
            buffered = []
    if buffered:
        yield from _merge_counts(buffered)


def count_terms(deduplicated_docs: DataFrame, min_documents: int) -> DataFrame:
    """Count occurrences per ``lang``, ``term`` and ``source`` in the output of :func:`collapse_duplicates`.

    ``n`` is the count in one source and ``n_lang`` the total across the language's sources. A term is a run of ASCII
    letters and non-ASCII characters, stored as bytes with A-Z lowercased. Terms are kept if their document frequency in
    the language, including duplicates, is at least ``min_documents``. Zero counts are omitted.
    """
    partial_counts = deduplicated_docs.mapInArrow(
        _count_partition, _PARTIAL_COUNTS_SCHEMA
    ).repartition("lang", "term")
    source_counts = partial_counts.groupBy(*_COUNT_KEY).agg(
        F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents")
    )
    # Skew isn't a concern here: after aggregation, even the most frequent term has only one row per source.
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "n_lang": F.sum("n").over(term_window),
        "n_documents": F.sum("n_documents").over(term_window),
    }
    return (
        source_counts.withColumns(totals)
        .filter(col("n_documents") >= min_documents)
        .drop("n_documents")
    )
