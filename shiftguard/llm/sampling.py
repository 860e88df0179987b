"""Bounded, deterministic sampling for fitting small models in a single process."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from shiftguard.runtime import collect_bounded, create_local_df

MAX_LABELS = 256
_HASH_RANGE = 1 << 62


def sample_per_label(examples: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Sample up to ``max_examples`` distinct rows, stratified evenly by non-null ``label`` (at least one per label).

    Rows are selected by a hash of their content, and ``place`` is each row's zero-based rank within its label. Only
    about twice the per-label quota is shuffled, regardless of how many rows a label has.
    """
    hashed = examples.filter(col("label").isNotNull()).withColumn(
        "draw",
        pmod(xxhash64(*examples.columns, lit(seed)), lit(_HASH_RANGE)) / _HASH_RANGE,
    )
    counts = hashed.groupBy("label").agg(
        approx_count_distinct("draw").alias("available")
    )
    labels = collect_bounded(counts, MAX_LABELS, "labels")
    quota = max(1, max_examples // max(1, len(labels)))
    candidates = hashed.join(
        broadcast(create_local_df(examples.sparkSession, labels, counts.schema)),
        "label",
    )
    candidates = candidates.filter(
        col("draw") * col("available") <= 2 * quota + 50
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy("draw")) - 1
    return candidates.select(*examples.columns, rank.alias("place")).filter(
        col("place") < quota
    )
