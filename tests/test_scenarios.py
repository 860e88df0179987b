"""Tests for simulated drift scenarios, synthetic labels and the resulting alerts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_set, count_distinct, explode, lit

from shiftguard import schema
from shiftguard.functions.dates import utc_week_start
from shiftguard.functions.draws import KeyedRandom
from shiftguard.operators import scenarios
from shiftguard.plans.stress import SCENARIO_WEEK
from shiftguard.queries import scenarios as queries
from shiftguard.schema import (
    COMMODITY,
    COMPLETENESS,
    DEVIATION,
    EXPEDITED,
    ID,
    MODE,
    RARITY,
    VALUE,
    WEIGHT,
)
from tests.builders import to_spark_df, make_shipments

ROWS = make_shipments(20_000, seed=11).set_index(ID)


def assert_mean_close(values, expected_mean):
    values = pd.Series(values).dropna().astype(float)
    assert values.mean() == pytest.approx(expected_mean, abs=4 * values.sem())


@pytest.fixture(scope="module")
def shipments(spark):
    return to_spark_df(spark, ROWS.reset_index(), "shipments")


@pytest.fixture(scope="module")
def batches(shipments):
    scenarios_df = scenarios.build_scenario_batches(
        shipments, list(scenarios.SCENARIOS), KeyedRandom(col(ID), 42)
    )
    scenarios_pdf = scenarios_df.toPandas().set_index(ID)
    return {
        name: batch.drop(columns="scenario").sort_index()
        for name, batch in scenarios_pdf.groupby("scenario")
    }


def get_changed_columns(batch):
    return {
        name
        for name in ROWS
        if not (
            (batch[name] == ROWS[name]) | batch[name].isna() & ROWS[name].isna()
        ).all()
    }


def test_each_scenario_changes_only_target_columns(batches):
    common_columns = {VALUE, schema.RATIO, COMPLETENESS, MODE}
    assert {name: get_changed_columns(batch) for name, batch in batches.items()} == {
        "none": set(),
        "subtle": common_columns,
        "moderate": common_columns | {COMMODITY, EXPEDITED},
        "major": common_columns | {COMMODITY, EXPEDITED, WEIGHT, DEVIATION},
        "missingness": set(schema.OPTIONAL_FEATURES),
        "unseen_category": {MODE, COMMODITY},
    }


def test_shifts_have_expected_magnitude(batches):
    major = batches["major"]
    moderate = batches["moderate"]
    log_factor = np.log(major[VALUE] / ROWS[VALUE])
    assert_mean_close(log_factor, 0.25)
    assert_mean_close((log_factor - 0.25) ** 2, 0.18**2)
    assert_mean_close((log_factor - 0.25) * np.log(major[WEIGHT] / ROWS[WEIGHT]), 0)
    assert_mean_close((log_factor - 0.25) * np.log(moderate[VALUE] / ROWS[VALUE]), 0)
    assert_mean_close(major[DEVIATION] - ROWS[DEVIATION], 0.35)
    assert_mean_close(major[MODE] == "sea", 0.15)
    for commodity, share in scenarios.MAJOR_COMMODITY_MIX.items():
        assert_mean_close(major[COMMODITY] == commodity, share)
    assert_mean_close(moderate[MODE][ROWS[MODE] == "road"] == "air", 0.18)
    assert_mean_close(moderate[EXPEDITED][ROWS[EXPEDITED] == 0], 0.08)
    np.testing.assert_allclose(major[COMPLETENESS], ROWS[COMPLETENESS] - 0.12)
    np.testing.assert_allclose(
        major[schema.RATIO], (major[VALUE] / major[WEIGHT]).round(4)
    )


def test_faults_are_injected_at_expected_rates(batches):
    injected_nulls = batches["missingness"].isna().where(ROWS.notna())
    assert_mean_close(injected_nulls[COMPLETENESS], 0.225)
    assert_mean_close(injected_nulls[schema.DOCUMENTS][ROWS[COMPLETENESS] < 0.55], 0.12)
    assert_mean_close(
        injected_nulls[schema.DOCUMENTS][ROWS[COMPLETENESS] >= 0.55], 0.10
    )
    unseen = batches["unseen_category"]
    assert_mean_close(
        (unseen[MODE] == "drone") & (unseen[COMMODITY] == "luxury_goods"), 0.08 * 0.05
    )


def test_missing_values_can_be_injected_at_any_rate(shipments):
    rng = KeyedRandom(col(ID), 1)
    assert_mean_close(
        scenarios.inject_missing_values(shipments, {MODE: 0.4}, rng)
        .toPandas()[MODE]
        .isna(),
        0.4,
    )
    with pytest.raises(ValueError, match="colour"):
        scenarios.inject_missing_values(shipments, {"colour": 0.4}, rng)


def test_drift_increases_with_period(shipments):
    periods_df = shipments.withColumn(schema.PERIOD, explode(lit([1, 2, 7])))
    drifted_pdf = (
        scenarios.apply_drift_by_period(periods_df, KeyedRandom(col(ID), 42))
        .toPandas()
        .set_index(ID)
        .sort_index()
    )
    baseline, mild, strong = (batch for _, batch in drifted_pdf.groupby(schema.PERIOD))
    assert get_changed_columns(baseline) == {schema.PERIOD}
    assert schema.DISCREPANCIES not in get_changed_columns(mild)
    np.testing.assert_allclose(mild[VALUE], ROWS[VALUE] * 1.12)
    np.testing.assert_allclose(strong[RARITY], (ROWS[RARITY] + 0.12).clip(upper=1))
    added_discrepancies = strong[schema.DISCREPANCIES] - ROWS[schema.DISCREPANCIES]
    assert_mean_close(added_discrepancies, 0.35)
    assert_mean_close(added_discrepancies == 0, np.exp(-0.35))


def test_sweep_distinguishes_scenarios(spark, tables, output):
    results = {
        row.scenario: row
        for row in queries.monitoring_scenario_sweep(
            spark, tables, output=output.path
        ).collect()
    }
    assert results["none"][2:] == ("no_material_drift", 0, 0, 0)
    assert results["subtle"].status != "critical" and results["moderate"].status in (
        "warning",
        "critical",
    )
    assert {results[name].status for name in ("major", *scenarios.FAULT_SCENARIOS)} == {
        "critical"
    }
    assert (output / "batch_metadata").read_table().select(
        "fingerprint"
    ).distinct().count() == 6
    assert len((output / "summary.json").read_json()["results"]) == 6
    batches_df = (output / "batches").read_table(
        schema.TABLE_SCHEMAS["monitored_shipments"]
    )
    distinct_weeks = collect_set(utc_week_start(col("event_time")))
    summary = batches_df.agg(
        count_distinct(ID), count_distinct("feed"), distinct_weeks
    ).first()
    assert summary == (6 * results["none"].batch_size, 6, [SCENARIO_WEEK])


def test_new_batches_alert_only_on_real_drift(spark, tables, output):
    rows = queries.monitoring_detection_validation(
        spark, tables, output=output.path
    ).collect()
    assert [row.batch_size for row in rows] == [1200] * 10
    assert (
        sum(row.status == "no_material_drift" for row in rows if row.scenario == "none")
        >= 4
    )
    by_scenario = {row.scenario: row for row in rows}
    assert by_scenario["moderate"].status in ("warning", "critical")
    assert {
        by_scenario[name].status for name in ("major", *scenarios.FAULT_SCENARIOS)
    } == {"critical"}
    assert COMPLETENESS in by_scenario["missingness"].warning_feature_names
    assert MODE in by_scenario["unseen_category"].warning_feature_names


def test_false_alarm_rate_is_low(spark, tables, output):
    previous, current = sorted(
        queries.monitoring_null_audit(
            spark, tables, replications=20, output=output.path
        ).collect()
    )
    assert (previous[:3], current[:3]) == (("1.0.0", 20, 1200), ("1.1.0", 20, 1200))
    assert (
        current.no_drift_rate >= 0.95 and current.warning_rate <= previous.warning_rate
    )
    assert (
        current.warning_rate + current.critical_rate + current.no_drift_rate
        == pytest.approx(1)
    )
    assert (output / "measures").read_table().where("n = 20").count() == 15 * 4 + 3


def test_major_drift_increases_simulated_review_workload(spark, tiny_tables):
    simulation_df = queries.monitoring_labelled_rehearsal(
        spark, tiny_tables, scenarios=["none", "major"]
    )
    major, baseline = sorted(simulation_df.collect())
    assert major.batch_size == baseline.batch_size
    assert major.review_workload_per_1000 > baseline.review_workload_per_1000
    assert baseline.positive_rate == pytest.approx(0.1295, abs=0.06)
