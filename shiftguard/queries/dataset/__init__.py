"""Ingest and validate labelled shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shiftguard.operators import validation
from shiftguard.plans import dataset
from shiftguard.queries.run import Option, QueryContext
from shiftguard.schema import ID, LABEL, PERIOD
from shiftguard.sources import deliveries
from shiftguard.sources.location import Location


def _read_csv_lines(ctx: QueryContext, files: str | None) -> DataFrame:
    return (
        deliveries.read_lines(Location(ctx.spark, files))
        if files
        else ctx.text_table("shipment_csv")
    )


def dataset_csv_ingest(
    spark: SparkSession, tables: str, *, files: str | None = None, **options: Option
) -> DataFrame:
    """Load incoming CSV files into the typed shipment table, quarantining malformed lines.

    Reads the lines of ``shipment_csv``, or the CSV files at the ``files`` path if given.
    """
    ctx = QueryContext(spark, tables, **options)
    return dataset.ingest_csv(_read_csv_lines(ctx, files), ctx.folder)


def file_schema_guard(
    spark: SparkSession, tables: str, *, files: str | None = None, **options: Option
) -> DataFrame:
    """Reject incoming files that lack required columns or contain target-leakage or PII columns."""
    ctx = QueryContext(spark, tables, **options)
    return deliveries.validate_headers(_read_csv_lines(ctx, files))


def dataset_validation_report(
    spark: SparkSession,
    tables: str,
    *,
    path: str | None = None,
    strict: bool = False,
    **options: Option,
) -> DataFrame:
    """List every failed check of ``shipments``, or of the Parquet table at ``path``, and write a report.

    With ``strict``, any issue fails the job.
    """
    ctx = QueryContext(spark, tables, **options)
    return dataset.validate_dataset(
        ctx.raw_shipments(path), ctx.folder, ctx.settings, strict
    )


def shipment_quarantine(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Write valid and invalid shipments separately, and return the failing columns of each quarantined row."""
    ctx = QueryContext(spark, tables, **options)
    quarantine = dataset.quarantine_invalid_rows(ctx.table("shipments"), ctx.folder)[
        "quarantine"
    ]
    return quarantine.select(ID, "missing_columns", "bad_columns", "n_copies")


def column_quality_profile(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Profile each raw shipment column: missing values, distinct values, rule violations and min/max."""
    ctx = QueryContext(spark, tables, **options)
    return validation.profile_columns(ctx.table("shipments"))


def vocabulary_violations(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """List the categories outside the allowed vocabularies, in labelled and in live data."""
    ctx = QueryContext(spark, tables, **options)
    labelled_violations, live_violations = (
        validation.find_vocabulary_violations(ctx.table(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("shipments", "monitored_shipments")
    )
    return labelled_violations.union(live_violations)


def positive_rate_by_period(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Track the class balance of the valid shipments, per period and overall."""
    ctx = QueryContext(spark, tables, **options)
    return validation.compute_positive_rates(
        validation.get_valid_shipments(ctx.table("shipments"), [PERIOD, LABEL])
    )
