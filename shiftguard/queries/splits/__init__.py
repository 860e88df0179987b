"""Queries for splitting and sampling labelled shipments, and for auditing the splits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shiftguard.operators import leakage, splits
from shiftguard.operators.fingerprint import fingerprint
from shiftguard.operators.validation import get_valid_shipments
from shiftguard.plans import dataset
from shiftguard.queries.run import Option, QueryContext
from shiftguard.runtime import materialize
from shiftguard.schema import (
    DATE,
    FEATURES,
    FOLDS,
    ID,
    LABEL,
    NUMERIC_FEATURES,
    PERIOD,
    SHIPMENT_COLUMNS,
)


def dataset_build_splits(
    spark: SparkSession,
    tables: str,
    *,
    path: str | None = None,
    strategy: str = "stratified",
    **options: Option,
) -> DataFrame:
    """Validate ``shipments``, or the table at ``path``, and write train, val and test folds with a manifest.

    ``strategy`` is "stratified" (random 70/10/20 split) or "time" (split by period).
    """
    ctx = QueryContext(spark, tables, **options)
    folds_df = dataset.build_splits(
        ctx.raw_shipments(path), ctx.folder, strategy, ctx.settings
    )
    return folds_df.select(ID, LABEL, "fold")


def time_split(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Write period-based folds so that models are evaluated on data newer than their training data."""
    ctx = QueryContext(spark, tables, **options)
    valid_df = materialize(get_valid_shipments(ctx.table("shipments")))
    return dataset.write_folds(valid_df, ctx.folder, "time", ctx.settings).select(
        ID, PERIOD, LABEL, "fold"
    )


def period_assignment(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Assign valid shipments to consecutive periods by date, with a fixed fraction of rows in each period."""
    ctx = QueryContext(spark, tables, **options)
    dates_df = get_valid_shipments(ctx.table("shipments"), [DATE]).withColumn(
        DATE, col(DATE).try_cast("date")
    )
    return splits.assign_periods(dates_df, ctx.settings.split)


def stratified_kfold(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Randomly assign training rows to cross-validation folds, stratified by label."""
    ctx = QueryContext(spark, tables, **options)
    return splits.stratified_kfold(
        ctx.fold("train", [LABEL]), ctx.settings.search.cv_folds, ctx.settings.seed
    )


def split_integrity(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Check the split manifest for null, duplicate, overlapping and unknown IDs."""
    ctx = QueryContext(spark, tables, **options)
    return leakage.check_split_integrity(
        ctx.table("split_manifest"), ctx.table("shipments")
    )


def split_overlap(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Count overlapping IDs for each pair of folds in the split manifest, with examples."""
    ctx = QueryContext(spark, tables, **options)
    return leakage.compute_split_overlap(ctx.table("split_manifest"))


def id_order_audit(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Check whether shipment IDs encode chronological order, and how often dates decrease when sorted by ID."""
    ctx = QueryContext(spark, tables, **options)
    return leakage.audit_id_order(ctx.table("shipments"))


def feature_leakage_inventory(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Measure each input feature's association with the training label, and list the excluded columns."""
    ctx = QueryContext(spark, tables, **options)
    return leakage.build_leakage_inventory(
        ctx.fold("train", [*NUMERIC_FEATURES, LABEL]), ctx.settings.validation
    )


def fold_fingerprints(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Compute each fold's row counts, date range and content hash for data lineage tracking."""
    ctx = QueryContext(spark, tables, **options)
    folds_df = reduce(
        DataFrame.union,
        (ctx.lazy_fold(fold).withColumn("fold", lit(fold)) for fold in FOLDS),
    )
    return folds_df.groupBy("fold").agg(
        count("*").alias("n"),
        F.sum(LABEL).alias("n_positive"),
        F.min(DATE).cast("date").alias("first_date"),
        F.max(DATE).cast("date").alias("last_date"),
        fingerprint(folds_df, SHIPMENT_COLUMNS).alias("fingerprint"),
    )
