"""Measure how term distributions differ between the sources of each language, and find each source's distinctive terms.

Term shares (relative frequencies) use add-one smoothing and are stored as integer parts per billion, so results are
exact on any cluster. The divergence between two sources is Pearson's chi-square: the sum of ``(p - q)^2 / q`` over all
terms.

Most terms are absent from most sources, and a source assigns the same *floor* share to every absent term. Each sum is
therefore first computed as if the two sources had no terms in common, which needs only a histogram of each source's
shares. It is then corrected for the common terms, row by row as in a sparse matrix product. Each task handles one
*block* of a language's terms and one *band* of its sources, so it stays small even with a large vocabulary or many
sources.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from shiftguard.llm.arrays import find_equal_runs, lengths_to_offsets, concat_ranges
from shiftguard.llm.term_counts import collapse_duplicates, count_terms
from shiftguard.operators.joins import lookup_join
from shiftguard.operators.ordering import top_n_per_group
from shiftguard.runtime import materialize
from shiftguard.sources.location import Location

SHARE_SCALE = 1_000_000_000

_GROUP_KEY = ["lang", "source"]
_TASK_KEY = ["lang", "block", "band"]


def _chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def iter_pairwise_divergences(
    terms: np.ndarray,
    sources: np.ndarray,
    shares: np.ndarray,
    floors: np.ndarray,
    band: Iterable[int] | None = None,
) -> Iterator[np.ndarray]:
    """For each source in ``band`` (default: all), yield its divergence from every source over the given terms.

    ``terms``, ``sources`` and ``shares`` form a sparse matrix in coordinate format. Term ids are contiguous from 0.
    """
    by_term = np.argsort(terms, kind="stable")
    sources_per_term = np.bincount(terms)
    by_source = np.lexsort((shares, sources))
    terms_per_source = np.bincount(sources, minlength=len(floors))
    term_starts = lengths_to_offsets(sources_per_term)
    source_starts = lengths_to_offsets(terms_per_source)
    run_starts, run_lengths = find_equal_runs(sources[by_source], shares[by_source])
    run_sources = sources[by_source[run_starts]]
    run_shares = shares[by_source[run_starts]]

    for source in range(len(floors)) if band is None else band:
        floor = floors[source]
        entries = by_source[source_starts[source] : source_starts[source + 1]]
        is_source_run = run_sources == source
        both_absent = _chi_square(floor, floors)
        sums = (len(sources_per_term) - len(entries) - terms_per_source) * both_absent
        sums += run_lengths[is_source_run] @ _chi_square(
            run_shares[is_source_run, None], floors
        )
        np.add.at(sums, run_sources, run_lengths * _chi_square(floor, run_shares))

        matches = by_term[
            concat_ranges(term_starts[terms[entries]], sources_per_term[terms[entries]])
        ]
        p = np.repeat(shares[entries], sources_per_term[terms[entries]])
        q = shares[matches]
        other_sources = sources[matches]
        disjoint_baseline = (
            _chi_square(p, floors[other_sources])
            + _chi_square(floor, q)
            - both_absent[other_sources]
        )
        np.add.at(sums, other_sources, _chi_square(p, q) - disjoint_baseline)
        yield sums


def _block_sums(shares: pa.Table, groups: pa.Table) -> pa.Table:
    """Compute one term block's partial divergence sums for the pairs whose first source is ``in_band``."""
    terms = shares["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    sources = pc.index_in(shares["source"], groups["source"]).to_numpy()
    band = np.flatnonzero(groups["in_band"])
    sums = np.stack(
        list(
            iter_pairwise_divergences(
                terms, sources, shares["p"].to_numpy(), groups["floor"].to_numpy(), band
            )
        )
    )
    row, col = np.nonzero(band[:, None] != np.arange(len(groups)))
    left_keys = groups.select(_GROUP_KEY).take(band[row])
    return pa.table(
        [*left_keys.columns, groups["source"].take(col), sums[row, col]],
        [*_GROUP_KEY, "item", "value"],
    )


def _smoothed_share(count: str, total: str) -> Column:
    # Cast to decimal: in a large corpus, a common term's count times a billion overflows 64 bits.
    return expr(
        f"1 + cast({count} + 1 AS decimal(20, 0)) * {SHARE_SCALE} div greatest({total}, 1)"
    )


def _group_totals(docs: DataFrame, counts: DataFrame, block_rows: int) -> DataFrame:
    """Compute the source and language share denominators and the task partitioning for each (language, source)."""
    source_totals = counts.groupBy(*_GROUP_KEY).agg(
        F.sum("n").alias("n"), F.count("*").alias("n_rows")
    )
    vocab_sizes = counts.groupBy("lang").agg(count_distinct("term").alias("n_terms"))
    groups = (
        docs.select(*_GROUP_KEY)
        .distinct()
        .join(source_totals.hint("merge"), _GROUP_KEY, "left")
    )
    lang_window = Window.partitionBy("lang")
    n_sources = F.count("*").over(lang_window)
    n_bands = least(ceil(n_sources * n_sources / block_rows), n_sources)
    return (
        groups.join(vocab_sizes.hint("merge"), "lang", "left")
        .fillna(0)
        .select(
            *_GROUP_KEY,
            (F.col("n") + F.col("n_terms")).alias("total"),
            (F.sum("n").over(lang_window) + F.col("n_terms")).alias("lang_total"),
            (F.floor(F.sum("n_rows").over(lang_window) / block_rows) + 1).alias(
                "n_blocks"
            ),
            n_bands.alias("n_bands"),
            (row_number().over(lang_window.orderBy("source")) % n_bands).alias(
                "own_band"
            ),
        )
    )


def _source_pair_divergences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    all_blocks, all_bands = (
        explode(sequence(lit(0), F.col(count) - 1)) for count in ("n_blocks", "n_bands")
    )
    block = pmod(xxhash64("term"), F.col("n_blocks"))
    blocks = shares.select(
        *_GROUP_KEY, "term", "p", block.alias("block"), all_bands.alias("band")
    )
    floors = groups.withColumn("block", all_blocks).withColumn("band", all_bands)
    in_band = F.col("band") == F.col("own_band")
    floors = floors.select(
        *_GROUP_KEY,
        _smoothed_share("0", "total").alias("floor"),
        "block",
        "band",
        in_band.alias("in_band"),
    )
    return (
        blocks.groupBy(*_TASK_KEY)
        .cogroup(floors.groupBy(*_TASK_KEY))
        .applyInArrow(
            _block_sums, "lang string, source string, item string, value long"
        )
        .groupBy(*_GROUP_KEY, "item")
        .agg(F.sum("value").alias("value"))
    )


def _overrepresented_terms(shares: DataFrame) -> DataFrame:
    overrepresented = shares.withColumn(
        "q", _smoothed_share("n_lang", "lang_total")
    ).filter(F.col("p") > F.col("q"))
    return overrepresented.selectExpr(
        *_GROUP_KEY, "string(term) AS item", "(p - q) * (p - q) div q AS value"
    )


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    block_rows: int = 1 << 18,
) -> DataFrame:
    """Return two ranked lists of ``item`` and ``value`` per ``lang`` and ``source``, identified by ``part``.

    ``pair`` rows hold the source's divergence from every other source in its language. ``term`` rows hold its
    ``top_terms`` most overrepresented terms, scored by their contribution to its divergence from the language overall.
    ``rank`` starts at 1 in descending order of value, with ties broken by the item's byte order. Only terms that occur
    in at least ``min_documents`` documents of a language are counted.

    A null text, language or source is treated as the empty string. Duplicate rows are all counted, texts are never
    truncated, and other columns are ignored. A source with no terms is compared using a uniform distribution. If its
    language has no qualifying terms, the divergences are 0. Empty input gives an empty result.

    Each task reads about ``block_rows`` counts and updates about as many pairs; this does not affect the result.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = docs.select(
        *(
            coalesce(docs[input_col].cast("string"), lit("")).alias(name)
            for name, input_col in columns.items()
        )
    )
    scratch = Location.scratch(docs.sparkSession, "term-counts")
    counts = scratch.write_table(count_terms(collapse_duplicates(docs), min_documents))
    groups = materialize(_group_totals(docs, counts, block_rows))
    shares = lookup_join(counts, groups, _GROUP_KEY).withColumn(
        "p", _smoothed_share("n", "total")
    )

    order = [desc("value"), asc("item")]
    pair_rank = row_number().over(Window.partitionBy(*_GROUP_KEY).orderBy(*order))
    pairs = _source_pair_divergences(shares, groups).withColumns(
        {"place": pair_rank, "part": lit("pair")}
    )
    terms = top_n_per_group(
        _overrepresented_terms(shares), _GROUP_KEY, order, top_terms
    ).withColumn("part", lit("term"))
    return pairs.unionByName(terms).select(
        *_GROUP_KEY, "part", "item", "value", F.col("place").alias("rank")
    )
