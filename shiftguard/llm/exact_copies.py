"""Find exact duplicate texts by most-significant-digit radix partitioning, without relying on hash equality.

All texts start in one bucket. Each pass splits every open bucket by the next bytes of its texts, the *digit*.
A bucket closes when it holds one row or all its texts are fully consumed. The digit width grows with each pass, so
even very long texts need only a few passes, and most rows are resolved in the first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from shiftguard.operators.joins import salted_join
from shiftguard.runtime import materialize

FIRST_DIGIT_BYTES = 256
_DIGIT_GROWTH_FACTOR = 16
_MAX_DIGIT_BYTES = 1 << 20
_ADDED_COLUMNS = ("keep_id", "group_size", "kept")


def _split(rows: DataFrame, offset: int, width: int) -> DataFrame:
    """Split each bucket of ``rows`` by the next digit, setting ``bucket`` to null where the new bucket is closed.

    Bucket sizes use partial aggregation and a salted join, so no single task receives all of a large bucket.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    digits = rows.select(
        "id",
        "text",
        "others",
        "bucket",
        substring(text_bytes, offset + 1, width).alias("digit"),
    )
    bucket_stats = digits.groupBy("bucket", "digit").agg(
        count("*").alias("size"),
        F.max("id").alias("largest"),
        F.max(length(text_bytes)).alias("longest"),
    )
    child_bucket = when(col("longest") > offset + width, monotonically_increasing_id())
    multi_row_buckets = materialize(
        bucket_stats.filter(col("size") > 1).withColumn("child", child_bucket)
    )
    return salted_join(digits, multi_row_buckets, ["bucket", "digit"], "left").select(
        "id",
        "text",
        "others",
        col("child").alias("bucket"),
        coalesce("largest", "id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def mark_exact_copies(
    docs: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
) -> DataFrame:
    """Return ``columns`` (default: all) for every row, adding ``keep_id``, ``group_size`` and ``kept``.

    Texts are compared byte for byte, and null equals the empty string. ``keep_id`` is the largest id among equal
    texts, or null if all their ids are null. ``kept`` is true for every row with that id, including repeated rows,
    and each counts toward ``group_size``. Existing columns with any of the three output names are replaced.
    Texts are compared in full regardless of length, and empty input gives an empty result.
    """
    output_columns = [
        name for name in columns or docs.columns if name.lower() not in _ADDED_COLUMNS
    ]
    row = struct("*")
    rows = docs.select(row.alias("row")).select(
        col("row")[id_col].alias("id"),
        col("row")[text_col].alias("text"),
        struct(
            *(
                col("row")[name].alias(name)
                for name in output_columns
                if name != text_col
            )
        ).alias("others"),
        lit(0).cast("long").alias("bucket"),
    )
    is_open = col("bucket").isNotNull()
    closed_dfs = []
    offset = 0
    width = first_digit_bytes
    while not closed_dfs or not rows.isEmpty():
        text_if_needed = when(is_open | lit(text_col in output_columns), col("text"))
        bucketed = materialize(
            _split(rows, offset, width).withColumn("text", text_if_needed)
        )
        closed_dfs.append(bucketed.filter(~is_open))
        rows = bucketed.filter(is_open)
        offset = offset + width
        width = min(width * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_BYTES)
    return reduce(DataFrame.unionByName, closed_dfs).select(
        *(
            (col("text") if name == text_col else col("others")[name]).alias(name)
            for name in output_columns
        ),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id unchanged. Ties are broken arbitrarily."""
    row = col("row")
    other_columns = struct(
        *(row[name].alias(name) for name in docs.columns if name != text_col)
    )
    nested = docs.select(struct("*").alias("row")).select(
        row[id_col].alias("doc_id"),
        row[text_col].alias("text"),
        other_columns.alias("row"),
    )
    retained = mark_exact_copies(nested).filter("kept")
    is_unique = col("group_size") == 1
    representatives = retained.filter(~is_unique).withColumn(
        "content", coalesce("text", lit(""))
    )
    deduplicated = retained.filter(is_unique).unionByName(
        representatives.dropDuplicates(["content"]).drop("content")
    )
    return deduplicated.select(
        *(
            (col("text") if name == text_col else row[name]).alias(name)
            for name in docs.columns
        )
    )
