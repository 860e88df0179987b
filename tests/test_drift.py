"""Tests for drift metrics against brute-force implementations, using batches with edge-case columns."""

import math

import numpy as np
import pandas as pd
import pytest

from shiftguard.functions.numeric import kolmogorov_tail
from shiftguard.operators import category_drift, drift
from shiftguard.queries.drift import drift_feature_severity
from shiftguard.runtime import create_local_df, materialize
from shiftguard.schema import DOCUMENTS, FEATURES, HISTORY, MODE, RARITY, VALUE
from shiftguard.settings import DEFAULTS
from shiftguard.sources.tables import read_table
from tests import brute_force

NUMERIC_COLUMNS = (VALUE, DOCUMENTS, HISTORY, RARITY)
BATCH_SCHEMA = f"batch string, {', '.join(f'{name} double' for name in NUMERIC_COLUMNS)}, {MODE} string"
RNG = np.random.default_rng(7)


def side(n_rows, value, documents, history, rarity, mode):
    columns = (
        np.resize(np.array(values, dtype=object), n_rows)
        for values in (value, documents, history, rarity, mode)
    )
    return pd.DataFrame(dict(zip((*NUMERIC_COLUMNS, MODE), columns)))


# Continuous, heavily tied, constant and all-null numeric columns, plus a categorical column with nulls.
REFERENCE = side(
    1001,
    RNG.normal(size=1001),
    [0.0, 0.0, 1.0, 2.0, 2.0, 2.0, None],
    0.1,
    None,
    ["air", "sea", "sea", None],
)
BATCHES = {
    "same": REFERENCE,
    "hot": side(
        1500,
        RNG.normal(0.3, 2, 1500),
        [-0.0, 1.5, 2.0, 7.0],
        [0.1, 0.2],
        0.5,
        ["air", "Air", "", None],
    ),
    "beyond": side(
        30, 1e6, [-1.0, -2.0], 9.0, None, [f"stray {i:02d}" for i in range(30)]
    ),
    "broken": side(
        6,
        [math.nan, None],
        [math.inf, -math.inf, 1.0],
        [math.inf, None],
        math.nan,
        None,
    ),
    "single": side(1, 0.0, 2.0, 0.1, 1.0, "sea"),
}


def make_batches_df(spark, batch_pdfs):
    rows = [
        (name, *row)
        for name, pdf in batch_pdfs.items()
        for row in pdf.itertuples(index=False)
    ]
    return materialize(create_local_df(spark, rows, BATCH_SCHEMA))


def compute_expected_metrics(metric_fn, **tolerance):
    return {
        (batch, name): pytest.approx(metric_fn(REFERENCE[name], pdf[name]), **tolerance)
        for batch, pdf in BATCHES.items()
        for name in NUMERIC_COLUMNS
    }


@pytest.fixture(scope="module")
def usual(spark):
    return make_batches_df(spark, {"usual": REFERENCE})


@pytest.fixture(scope="module")
def reference(usual):
    return drift.DriftReference.of(usual)


@pytest.fixture(scope="module")
def batches(spark):
    return make_batches_df(spark, BATCHES)


def test_kolmogorov_tail_matches_known_critical_values(spark):
    critical_df = create_local_df(
        spark, [(0.82757,), (1.22385,), (1.35810,), (1.62762,)], "x double"
    )
    actual = [row[0] for row in critical_df.select(kolmogorov_tail("x")).collect()]
    assert actual == pytest.approx([0.5, 0.1, 0.05, 0.01], rel=1e-4)


@pytest.mark.parametrize("by", [[], ["feed", "batch_no"]])
def test_drift_plan_scans_twice_without_python_udfs_or_single_partition(
    spark, tiny_tables, reference, monkeypatch, by
):
    captured_dfs = []
    monkeypatch.setattr(
        drift, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(
        drift.compute_drift_metrics(
            read_table(spark, tiny_tables, "monitored_shipments"), by, reference
        )
    )
    plans = "".join(
        df.select("*")._jdf.queryExecution().executedPlan().toString()
        for df in captured_dfs
    )
    assert plans.count("FileScan") == 2
    assert not any(
        keyword in plans for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_drift_from_baseline_matches_brute_force(usual, batches, many_tasks):
    metrics_df = drift.compute_drift_from_baseline(
        usual, batches, ["batch"], DEFAULTS.monitoring.psi_bins
    )
    rows = {(row.batch, row.feature): row for row in metrics_df.collect()}
    assert [rows.pop((batch, MODE)).unseen_category_rate for batch in BATCHES] == [
        0,
        2 / 3,
        1,
        0,
        0,
    ]
    assert {
        key: row.ks_statistic for key, row in rows.items()
    } == compute_expected_metrics(brute_force.ks)
    assert {key: row.psi for key, row in rows.items()} == compute_expected_metrics(
        brute_force.psi
    )


def test_psi_mean_shift_and_missing_rate(batches, reference):
    rows = {
        (row.batch, row.feature): row
        for row in drift.compute_binned_feature_drift(
            batches, ["batch"], reference
        ).collect()
    }
    assert {key: row.psi for key, row in rows.items()} == compute_expected_metrics(
        brute_force.psi
    )
    assert rows["beyond", VALUE].n_out_of_range == 30
    assert rows["same", HISTORY].standardized_mean_difference == 0
    assert rows["beyond", HISTORY].standardized_mean_difference == math.inf
    assert rows["single", VALUE].standardized_mean_difference is None
    assert (
        rows["broken", VALUE].missing_rate_change,
        rows["broken", HISTORY].missing_rate_change,
    ) == (1, 0.5)


def test_category_drift_metrics(batches, reference):
    counts_df = category_drift.count_categories(batches, ["batch"], [MODE])
    rows = {
        row.batch: row
        for row in category_drift.compute_category_drift(
            counts_df, ["batch"], reference.categories
        ).collect()
    }
    for batch, pdf in BATCHES.items():
        expected = brute_force.category_distances(
            list(REFERENCE[MODE]), list(pdf[MODE])
        )
        actual = (
            rows[batch].jensen_shannon_divergence,
            rows[batch].total_variation_distance,
        )
        assert actual == pytest.approx(expected, abs=1e-14)
    assert [
        rows[batch].unseen_category_rate for batch in ("hot", "beyond", "broken")
    ] == [2 / 3, 1, 0]
    unseen_df = category_drift.unseen_categories(
        counts_df, ["batch"], reference.categories
    ).drop("feature")
    assert dict(unseen_df.collect()) == {
        "hot": ["", "Air"],
        "beyond": list(BATCHES["beyond"][MODE][:20]),
    }


@pytest.mark.parametrize("kept", [DOCUMENTS, MODE])
def test_missing_columns_are_skipped_and_thresholds_can_be_overridden(
    batches, reference, kept
):
    metrics_df = materialize(
        drift.compute_drift_metrics(batches.select("batch", kept), ["batch"], reference)
    )
    custom_limits = dict.fromkeys(
        DEFAULTS.alerts.feature_limits, {"warning": 0.001, "critical": 99}
    )
    custom_settings = DEFAULTS.overridden({"alerts": {"feature_limits": custom_limits}})
    for policy, severity in [
        (DEFAULTS.alerts, "critical"),
        (custom_settings.alerts, "warning"),
    ]:
        rows = (
            drift.classify_feature_severity(metrics_df, ["batch"], policy)
            .where("batch IN ('hot', 'same')")
            .collect()
        )
        assert sorted((row.feature, row.batch, row.severity) for row in rows) == [
            (kept, "hot", severity),
            (kept, "same", "none"),
        ]


def test_feature_severity_skips_features_missing_from_either_table(
    spark, tiny_tables, output
):
    for name, missing_column in (("shipments", VALUE), ("monitored_shipments", MODE)):
        (output / f"{name}.parquet").write_table(
            read_table(spark, tiny_tables, name).drop(missing_column)
        )
    rows = drift_feature_severity(spark, output.path).collect()
    assert {row.feature for row in rows} == set(FEATURES) - {VALUE, MODE}
