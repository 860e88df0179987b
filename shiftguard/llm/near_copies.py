"""Self-join documents on the Jaccard similarity of their word shingles, using a blocked sparse matrix product.

Multiplying the incidence matrix by its transpose gives the intersection size of every document pair. Rows are packed
into bounded-size blocks, with similar rows together. Two blocks form a *tile* only if bounds derived from the set
sizes allow a match between them. Each task accumulates a tile's intersection sizes, applies the exact threshold, and
emits only the edges needed to connect the matches, so document pairs are never materialized as rows.

A *family* (a group of likely duplicates) that spans many blocks is first compared block by adjacent block. Blocks of
rows connected by that pass are never multiplied with each other, which keeps the work for the family linear. Neither
are blocks of skewed rows that share a common template, which are tiled separately by :mod:`shiftguard.llm.crowds`.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shiftguard.llm.arrays import from_binary_array, lengths_to_segment_ids
from shiftguard.llm.components import connected_components
from shiftguard.llm.crowds import build_skew_tiles, find_skewed_rows
from shiftguard.llm.incidence import ENTRY_DTYPE, build_incidence_matrix, row_load
from shiftguard.llm.texts import BLOCK_BYTES, select_id_and_bytes
from shiftguard.operators.joins import lookup_join, salted_join
from shiftguard.runtime import materialize

_STRIP_COLUMNS = 2048
# Block states: links not yet known, family already connected, or skewed rows that are handled separately.
_OPEN, _CONNECTED, _CROWD = range(3)
_FAMILY_KIND_COLUMN = "block.family.kind"


def _iter_dense_strips(
    rows: pa.StructArray, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a block's weights for the given sorted columns as dense strips of bounded width."""
    entries, lengths = from_binary_array(rows.field("entries"), ENTRY_DTYPE)
    selected = np.isin(entries["column"], columns)
    row_indices = lengths_to_segment_ids(lengths)[selected]
    weights = entries["weight"][selected]
    strip_ids, column_indices = np.divmod(
        np.searchsorted(columns, entries["column"][selected]), _STRIP_COLUMNS
    )
    for strip_id, start in enumerate(range(0, len(columns), _STRIP_COLUMNS)):
        strip = np.zeros((len(rows), min(_STRIP_COLUMNS, len(columns) - start)))
        in_strip = strip_ids == strip_id
        strip[row_indices[in_strip], column_indices[in_strip]] = weights[in_strip]
        yield strip


def _tile_links(
    left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> np.ndarray:
    """Return (id, root) pairs, where the root is the smallest id in the id's connected component within this tile."""
    columns = np.intersect1d(
        *(
            from_binary_array(side.field("entries"), ENTRY_DTYPE)[0]["column"]
            for side in (left, right)
        )
    )
    intersection = np.zeros((len(left), len(right)), np.int64)
    for left_strip, right_strip in zip(
        _iter_dense_strips(left, columns), _iter_dense_strips(right, columns)
    ):
        intersection += (left_strip @ np.sign(right_strip).T).astype(np.int64)
    union = (
        left.field("size").to_numpy()[:, None]
        + right.field("size").to_numpy()
        - intersection
    )
    left_indices, right_indices = np.nonzero(
        threshold.denominator * intersection >= threshold.numerator * union
    )

    ids, nodes = np.unique(
        np.append(left.field("doc_id"), right.field("doc_id")), return_inverse=True
    )
    roots = np.arange(len(ids))
    edges = np.stack((nodes[left_indices], nodes[len(left) + right_indices]))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
    return np.stack((ids, ids[roots]))[:, ids != ids[roots]]


def _multiply(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Multiply the (left, right) blocks of each tile and return the resulting (node, root) links."""

    def compute_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                _tile_links(left.values, right.values, threshold)
                for left, right in zip(*batch.columns)
            ]
            yield pa.record_batch(list(np.hstack(links)), names=["node", "root"])

    return tiles.select("left", "right").mapInArrow(
        compute_links, "node long, root long"
    )


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each ``family`` into as many ``slices`` as its load requires."""
    slice_counts = rows.groupBy("family").agg(
        ceil(F.sum(row_load()) / block_rows).alias("slices")
    )
    assigned_rows = salted_join(rows, slice_counts, ["family"]).withColumn(
        "slice", pmod(xxhash64("doc_id"), "slices")
    )
    return materialize(assigned_rows.withColumn("block", struct("family", "slice")))


def _blocks(assigned_rows: DataFrame) -> DataFrame:
    return materialize(
        assigned_rows.groupBy("block").agg(
            collect_list(struct("doc_id", "size", "entries")).alias("rows")
        )
    )


def _join_block_rows(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each (block, partner) pair with the rows of both blocks."""
    pairs = materialize(pairs)
    left = salted_join(pairs, blocks.toDF("block", "left"), ["block"])
    right = salted_join(pairs, blocks.toDF("partner", "right"), ["partner"])
    return left.join(right.hint("merge"), ["block", "partner"])


def _link_adjacent_blocks(large_families: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the links between each block and the next block in its family."""
    next_block = struct("family", ((col("slice") + 1) % col("slices")).alias("slice"))
    pairs = large_families.select("block", next_block.alias("partner")).distinct()
    return _multiply(_join_block_rows(pairs, _blocks(large_families)), threshold)


def _candidate_block_pairs(assigned_rows: DataFrame) -> DataFrame:
    """Return block pairs that share a prefix column, pass the size filter, and aren't known to be connected.

    The blocks of a connected family form one ``side``, as do all blocks of skewed rows; every other block is its own
    side. For each column, the side with the most blocks is left out of one input of the self-join, so pairs within
    that side are never enumerated.
    """
    kind = col(_FAMILY_KIND_COLUMN)
    side = struct(
        kind.alias("kind"),
        when(kind != _CROWD, col("block.family.key")).alias("key"),
        when(kind == _OPEN, col("block.slice")).alias("slice"),
    )
    postings = assigned_rows.select("block", "size", inline("prefix")).groupBy(
        "column", "block"
    )
    postings = materialize(
        postings.agg(
            F.min("size").alias("size"), F.max("reach").alias("reach")
        ).withColumn("side", side)
    )
    side_stats = postings.groupBy("column", "side").agg(
        count("*").alias("blocks"), F.min("size").alias("size")
    )
    column_stats = side_stats.groupBy("column").agg(
        F.max(struct("blocks", "side"))["side"].alias("largest"),
        F.min("size").alias("least"),
        count("*").alias("n"),
    )
    probes = salted_join(postings, column_stats.filter(col("n") > 1), ["column"])
    probes = probes.filter(
        (col("side") != col("largest")) & (col("reach") >= col("least"))
    )
    probes = probes.select(
        "column", struct("block", "side", "size", "reach").alias("other")
    )
    joined = salted_join(postings, probes, ["column"])
    size_filter = (col("size") <= col("other.reach")) & (
        col("other.size") <= col("reach")
    )
    return (
        joined.filter(size_filter & (col("side") != col("other.side")))
        .select(
            least("block", "other.block").alias("block"),
            greatest("block", "other.block").alias("partner"),
        )
        .distinct()
    )


def _remaining_links(assigned_rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Find links within and between all blocks, except within a connected family or among the skewed rows."""
    blocks = _blocks(assigned_rows)
    diagonal = blocks.filter(col(_FAMILY_KIND_COLUMN) == _OPEN).selectExpr(
        "rows AS left", "rows AS right"
    )
    return _multiply(
        diagonal.unionByName(
            _join_block_rows(_candidate_block_pairs(assigned_rows), blocks).select(
                "left", "right"
            )
        ),
        threshold,
    )


def _regroup_by_component(
    rows: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Reassign rows to blocks, giving each sufficiently large component its own family."""
    large_components = (
        components.groupBy("root").count().filter(4 * col("count") >= block_rows)
    )
    members = salted_join(
        components, large_components, ["root"], "left_semi"
    ).withColumnRenamed("node", "doc_id")
    kind = when(col("root").isNotNull(), _CONNECTED).otherwise(_OPEN)
    family = struct(kind.alias("kind"), coalesce("root", "anchor").alias("key"))
    return _assign_blocks(
        materialize(rows.join(members, "doc_id", "left").withColumn("family", family)),
        block_rows,
    )


def _isolate_skewed_rows(assigned_rows: DataFrame, skewed_ids: DataFrame) -> DataFrame:
    """Move the rows whose ids are in ``skewed_ids`` into separate blocks."""
    flagged = assigned_rows.join(
        skewed_ids.withColumn("kind", lit(_CROWD)), "doc_id", "left"
    )
    return materialize(
        flagged.withColumn(
            "block",
            col("block").withField(
                "family.kind", coalesce("kind", _FAMILY_KIND_COLUMN)
            ),
        )
    )


def _find_similarity_links(
    rows: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Return links with the same connected components as the full graph of similar pairs."""
    anchor_family = struct(lit(_OPEN).alias("kind"), col("anchor").alias("key"))
    assigned_rows = _assign_blocks(rows.withColumn("family", anchor_family), block_rows)
    link_dfs = []
    large_families = assigned_rows.filter(col("slices") > 1)
    if not large_families.isEmpty():
        components = connected_components(
            _link_adjacent_blocks(large_families, threshold)
        )
        assigned_rows = _regroup_by_component(rows, components, block_rows)
        link_dfs.append(components)
    skewed_ids = find_skewed_rows(
        assigned_rows.filter(col(_FAMILY_KIND_COLUMN) == _OPEN), block_rows
    )
    if skewed_ids is not None:
        assigned_rows = _isolate_skewed_rows(assigned_rows, skewed_ids)
        link_dfs.append(
            _multiply(
                build_skew_tiles(
                    assigned_rows.filter(col(_FAMILY_KIND_COLUMN) == _CROWD),
                    threshold,
                    block_rows,
                ),
                threshold,
            )
        )
    return reduce(
        DataFrame.unionByName, link_dfs, _remaining_links(assigned_rows, threshold)
    )


def near_duplicate_components(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 512,
    chunk_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per row.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words`` words is
    a single shingle. Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``,
    compared using integer arithmetic. A null text or one without words matches nothing. Rows with the same id share
    a component; a row with a null id matches nothing and has a null component. Texts are never truncated, other
    columns are ignored, and empty input gives an empty result.

    ``block_rows`` and ``chunk_bytes`` bound per-task memory and don't affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    rows = materialize(
        build_incidence_matrix(
            select_id_and_bytes(docs, id_col, text_col),
            shingle_words,
            ratio,
            chunk_bytes,
        )
    )
    candidates = materialize(rows.filter(col("anchor").isNotNull()).distinct())
    roots = connected_components(
        _find_similarity_links(candidates, ratio, block_rows)
    ).withColumnRenamed("node", "doc_id")
    shingle_counts = rows.select("doc_id", col("size").alias("n_shingles"))
    component_id = coalesce("root", "doc_id").alias("component_id")
    return shingle_counts.join(roots, "doc_id", "left").select(
        *shingle_counts.columns, component_id
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **options: str | float
) -> DataFrame:
    """Keep only the smallest id in each :func:`near_duplicate_components` group; rows with a null id are kept."""
    components = near_duplicate_components(docs, id_col=id_col, **options)
    duplicate_ids = materialize(
        components.filter(col("doc_id") != col("component_id"))
        .select("doc_id")
        .distinct()
    )
    rows = docs.select(
        docs[id_col].cast("long").alias("doc_id"), struct("*").alias("row")
    )
    return lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")
