"""Stress tests for the model and its monitoring, using controlled perturbations of real data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftguard import schema
from shiftguard.functions.draws import KeyedRandom
from shiftguard.operators.scenarios import (
    FAULT_SCENARIOS,
    SCENARIOS,
    SHIFT_SCENARIOS,
    build_scenario_batches,
    apply_drift_by_period,
)
from shiftguard.operators.validation import get_valid_shipments
from shiftguard.plans import stress
from shiftguard.queries.run import Option, QueryContext
from shiftguard.schema import (
    COMMODITY,
    COMPLETENESS,
    EXPEDITED,
    FEATURES,
    ID,
    MODE,
    VALUE,
)


def _draws(ctx: QueryContext) -> KeyedRandom:
    return KeyedRandom(col(ID), ctx.settings.seed)


def scenario_shift(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Apply subtle, moderate and major covariate shifts to the training set."""
    ctx = QueryContext(spark, tables, **options)
    columns = (
        VALUE,
        schema.WEIGHT,
        schema.RATIO,
        MODE,
        COMMODITY,
        COMPLETENESS,
        schema.DEVIATION,
        EXPEDITED,
    )
    shifted_df = build_scenario_batches(
        ctx.lazy_fold("train", columns), SHIFT_SCENARIOS, _draws(ctx)
    )
    return shifted_df.select("scenario", ID, *columns)


def scenario_data_faults(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Inject missing values or unseen categories into the training set."""
    ctx = QueryContext(spark, tables, **options)
    columns = (MODE, COMMODITY, *schema.OPTIONAL_FEATURES, schema.LABEL)
    faulty_df = build_scenario_batches(
        ctx.lazy_fold("train", columns), FAULT_SCENARIOS, _draws(ctx)
    )
    return faulty_df.select("scenario", ID, *columns)


def period_shift(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Inject drift that increases each period into valid shipments, to test time-based validation."""
    ctx = QueryContext(spark, tables, **options)
    columns = (
        schema.PERIOD,
        VALUE,
        COMPLETENESS,
        schema.RARITY,
        EXPEDITED,
        MODE,
        schema.DISCREPANCIES,
    )
    return apply_drift_by_period(
        get_valid_shipments(ctx.table("shipments"), columns), _draws(ctx)
    )


def monitoring_scenario_sweep(
    spark: SparkSession,
    tables: str,
    *,
    scenarios: Sequence[str] = tuple(SCENARIOS),
    **options: Option,
) -> DataFrame:
    """Run monitoring on each stress scenario to show what the alert policy detects."""
    ctx = QueryContext(spark, tables, **options)
    return stress.sweep_scenarios(
        ctx.fold("train", FEATURES), ctx.champion, ctx.folder, ctx.settings, scenarios
    )


def monitoring_null_audit(
    spark: SparkSession,
    tables: str,
    *,
    replications: int = stress.NULL_REPLICATIONS,
    first_seed: int = stress.NULL_FIRST_SEED,
    **options: Option,
) -> DataFrame:
    """Estimate each alert policy's false alarm rate on batches with no drift."""
    ctx = QueryContext(spark, tables, **options)
    seeds = range(first_seed, first_seed + replications)
    return stress.audit_false_alarms(
        ctx.fold("train", FEATURES), ctx.champion, seeds, ctx.folder, ctx.settings
    )


def monitoring_detection_validation(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Verify on new samples that the policy alerts on shifted batches and not on unshifted ones."""
    ctx = QueryContext(spark, tables, **options)
    return stress.validate_detection(
        ctx.fold("train", FEATURES), ctx.champion, ctx.folder, ctx.settings
    )


def monitoring_labelled_rehearsal(
    spark: SparkSession,
    tables: str,
    *,
    scenarios: Sequence[str] = ("none", *SHIFT_SCENARIOS),
    **options: Option,
) -> DataFrame:
    """Simulate each shift's effect on the champion's performance and review workload, using proxy labels."""
    ctx = QueryContext(spark, tables, **options)
    return stress.simulate_labelled_monitoring(
        ctx.fold("train", FEATURES), ctx.champion, scenarios, ctx.settings.seed
    )
