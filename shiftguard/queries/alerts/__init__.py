"""Apply the alert policy to stored drift reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftguard.operators import alerts
from shiftguard.plans.reports import export_reports
from shiftguard.queries.run import Option, QueryContext
from shiftguard.sources.tables import read_table_or_empty


def monitoring_report_export(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Publish every report as JSON, CSV and text, with each reason's role and a recommended action."""
    ctx = QueryContext(spark, tables, **options)
    return export_reports(ctx.table("drift_reports"), ctx.folder, ctx.settings.alerts)
