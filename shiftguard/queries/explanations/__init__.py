"""Feature importance and attribution for the champion and the tree-based comparison models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftguard.explain import linear
from shiftguard.queries.run import Option, QueryContext
from shiftguard.schema import ID


def _load_linear_models(ctx: QueryContext) -> DataFrame:
    return (
        linear.build_model_table(ctx.spark, ctx.champion)
        if ctx.model
        else ctx.table("linear_models")
    )


def coefficient_table(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Rank each linear model's coefficients and convert them to the original feature units."""
    ctx = QueryContext(spark, tables, **options)
    return linear.coefficient_table(_load_linear_models(ctx))


def grouped_importance(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Aggregate each linear model's coefficients into one importance score per input feature."""
    ctx = QueryContext(spark, tables, **options)
    return linear.grouped_importance(_load_linear_models(ctx))


def local_contributions(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Decompose each live shipment's logit into feature contributions, flagging imputed and unseen values."""
    ctx = QueryContext(spark, tables, **options)
    model = linear.get_linear_model(ctx.champion)
    return linear.input_contributions(
        ctx.table("monitored_shipments"), model, [ID, "arrived_at"]
    )
