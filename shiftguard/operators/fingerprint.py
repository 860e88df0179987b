"""Content digests that don't depend on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, sha2, xxhash64

from shiftguard.functions.numeric import nan_to_null


def sum_row_hashes(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an aggregate expression that sums row hashes over ``columns``. The sum is additive across partitions.

    XOR is avoided because duplicate rows would cancel out. Spark's hash skips nulls, so each value is prefixed with
    a null indicator.
    """
    dtypes = dict(df.dtypes)
    values = [
        nan_to_null(col(name)) if dtypes[name] == "double" else col(name)
        for name in columns
    ]
    return F.sum(
        xxhash64(*(part for value in values for part in (value.isNull(), value))).cast(
            "decimal(28,0)"
        )
    )


def digest(
    df: DataFrame, columns: Sequence[str], n_rows: Column, hash_sum: Column
) -> Column:
    """Build a :func:`fingerprint` from a row count and the result of :func:`sum_row_hashes`."""
    dtypes = dict(df.dtypes)
    schema_ddl = lit(",".join(f"{name} {dtypes[name]}" for name in columns))
    return sha2(
        concat_ws("|", schema_ddl, n_rows.cast("string"), hash_sum.cast("string")), 256
    )


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an aggregate expression that hashes the schema and contents of ``columns``, including duplicate rows."""
    return digest(df, columns, count("*"), sum_row_hashes(df, columns))


def compute_table_fingerprint(df: DataFrame) -> str:
    """Compute the fingerprint of an entire table."""
    return df.agg(fingerprint(df, df.columns)).first()[0]
