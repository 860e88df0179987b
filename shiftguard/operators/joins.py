"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from shiftguard.runtime import get_shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024
_MAX_HOT_KEYS = 1000
_SALT = "_salt"


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast, based on its size when serialized as JSON."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is within the limit; otherwise leave it to be shuffled."""
    return broadcast(df) if is_broadcastable(df) else df


def _find_hot_keys(keys_df: DataFrame) -> dict[int, int]:
    """Return the salt factor for each ``key`` value that would fill more than half an average shuffle partition."""
    n_partitions = get_shuffle_partitions(keys_df.sparkSession)
    total, top_keys = keys_df.agg(
        F.count("*"), expr(f"approx_top_k(key, {min(2 * n_partitions, _MAX_HOT_KEYS)})")
    ).first()
    salt_factors = {
        key: min(math.ceil(2 * n_partitions * count / total), n_partitions, count)
        for key, count in top_keys
    }
    return {key: factor for key, factor in salt_factors.items() if factor > 1}


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` that has few rows per join key, salting the hot keys in ``rows``.

    A single-pass sketch finds up to 1,000 hot keys. Their rows are salted by source partition ID, which
    also spreads exact duplicates and is stable across task retries. Only the matching rows in
    ``lookup_df`` are replicated, in proportion to each key's frequency.
    ``how`` must be inner, left, left_semi or left_anti.
    """
    key_hash = xxhash64(*on)
    hot_keys = _find_hot_keys(rows.select(key_hash.alias("key")))
    factor_cases = (
        when(
            key_hash.isin([key for key in hot_keys if hot_keys[key] == salt_factor]),
            salt_factor,
        )
        for salt_factor in set(hot_keys.values())
    )
    salt_factor = coalesce(*factor_cases, lit(1))
    left_df = rows.withColumn(_SALT, spark_partition_id() % salt_factor)
    right_df = lookup_df.withColumn(_SALT, explode(sequence(lit(0), salt_factor - 1)))
    return left_df.join(right_df, [*on, _SALT], how).drop(_SALT)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a stored or materialized ``lookup_df`` if it is small; otherwise use :func:`salted_join`."""
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, how)
