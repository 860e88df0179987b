"""Readers for input tables, each stored as a ``<name>.parquet`` file or directory under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftguard.runtime import create_local_df
from shiftguard.schema import TABLE_SCHEMAS
from shiftguard.sources.location import Location


def get_table_location(spark: SparkSession, root: str, name: str) -> Location:
    """Return the expected location of table ``name`` under ``root``."""
    return Location(spark, root) / f"{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return get_table_location(spark, root, name).read_table(TABLE_SCHEMAS[name])


def read_stored_columns(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table, dropping declared columns missing from its files, which would otherwise read as null."""
    df = read_table(spark, root, name)
    stored_columns = get_table_location(spark, root, name).read_table().columns
    return df.select(*(column for column in df.columns if column in stored_columns))


def read_table_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame with its schema if it doesn't exist yet."""
    if get_table_location(spark, root, name).exists():
        return read_table(spark, root, name)
    return create_local_df(spark, [], TABLE_SCHEMAS[name])


def stream_table(
    spark: SparkSession, root: str, name: str, files_per_trigger: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    get_table_location(spark, root, name).require("table")
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    glob_pattern = Location(spark, root) / f"{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(glob_pattern.path)
