"""Tests for validating, splitting and sampling labelled shipments."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from shiftguard import schema
from shiftguard.errors import InvalidDataError, LeakageError
from shiftguard.operators import leakage, splits, validation
from shiftguard.operators.fingerprint import compute_table_fingerprint
from shiftguard.plans import dataset
from shiftguard.queries.splits import fold_fingerprints
from shiftguard.runtime import create_local_df
from shiftguard.schema import ID, LABEL
from tests.builders import to_spark_df, make_shipments
from tests.compare import assert_same_rows


def test_clean_table_passes_strict_validation(train, output):
    assert dataset.validate_dataset(train, output, strict=True).count() == 0
    report = (output / "validation_report.json").read_json()
    assert (
        report["ok"],
        report["n_rows"],
        list(report["positive_rate_by_period"]),
    ) == (True, 1500, ["0"])


def test_validation_reports_table_level_issues(spark, output):
    shipments_pdf = (
        make_shipments(2000, seed=3)
        .fillna(0.5)
        .assign(requires_review=np.arange(2000) % 2)
    )
    shipments_pdf[schema.EXPEDITED] = shipments_pdf[LABEL]
    shipments_df = to_spark_df(spark, shipments_pdf, "shipments").withColumns(
        {"logit": lit(0), "Passport_No": lit(None).cast("int")}
    )
    with pytest.raises(InvalidDataError):
        dataset.validate_dataset(shipments_df.drop(schema.HOUR), output, strict=True)
    issues = (output / "validation_report.json").read_json()["issues"]
    assert [tuple(issue.values()) for issue in issues] == [
        ("absent_columns", schema.HOUR, 0),
        ("forbidden_columns", "logit", 0),
        ("label_leakage", schema.EXPEDITED, pytest.approx(1)),
        ("missing_value", schema.HOUR, 2000),
        ("no_missing_data", "*", 0),
        ("positive_rate", LABEL, 0.5),
        ("protected_fragments", "passport", 0),
    ]


def test_raw_values_are_validated_before_casting(spark, output):
    shipments_pdf = make_shipments(40, seed=6).astype(
        {LABEL: float, schema.HOUR: float, schema.RARITY: str}
    )
    (
        shipments_pdf.loc[0, LABEL],
        shipments_pdf.loc[1, LABEL],
        shipments_pdf.loc[2, schema.HOUR],
        shipments_pdf.loc[3, schema.RARITY],
    ) = (0.6, 1.7, 22.9, "n/a")
    folds_df = dataset.build_splits(spark.createDataFrame(shipments_pdf), output)
    issues = (output / "validation_report.json").read_json()["issues"]
    assert [tuple(issue.values()) for issue in issues] == [
        ("bad_label", LABEL, 2),
        ("out_of_range", schema.RARITY, 1),
        ("out_of_range", schema.HOUR, 1),
    ]
    assert sorted(
        row[ID] for row in (output / "quarantine").read_table().collect()
    ) == list(shipments_pdf[ID][:4])
    assert folds_df.drop("fold").dtypes == [
        (name, rule.dtype) for name, rule in schema.RULES.items()
    ]
    fingerprints = dict(
        fold_fingerprints(spark, "", splits=output.path)
        .select("fold", "fingerprint")
        .collect()
    )
    assert fingerprints["train"] == compute_table_fingerprint(
        dataset.read_fold(output, "train")
    )


def test_validation_and_leakage_checks_handle_empty_table(train, output):
    empty_df = train.limit(0)
    assert dataset.validate_dataset(empty_df, output).collect() == [("empty", "*", 0)]
    assert [row[1:] for row in validation.profile_columns(empty_df).collect()] == [
        (0, 0, 0, 0, 0, None, None)
    ] * 19
    assert validation.compute_positive_rates(empty_df).collect() == [
        ("all", 0, 0, None)
    ]
    assert leakage.audit_id_order(empty_df).collect() == [(0, 0, None, 0)]
    assert leakage.build_leakage_inventory(empty_df).count() == 21


def test_stored_folds_have_exact_sizes_and_class_balance(spark, output, many_tasks):
    clean_pdf = make_shipments(1003, seed=4)
    dirty_pdf = pd.concat(
        [
            clean_pdf,
            clean_pdf.iloc[[0] * 500],
            make_shipments(5, seed=5).assign(transport_mode="Air"),
        ]
    )
    folds_pdf = dataset.build_splits(
        to_spark_df(spark, dirty_pdf, "shipments"), output
    ).toPandas()

    expected_sizes = {"train": 701, "val": 101, "test": 201}
    assert sorted(folds_pdf[ID]) == list(clean_pdf[ID])
    assert (
        (output / "manifest.json").read_json()["counts"]
        == expected_sizes
        == folds_pdf["fold"].value_counts().to_dict()
    )
    for _, group in folds_pdf.groupby("fold"):
        assert abs(group[LABEL].sum() - len(group) * clean_pdf[LABEL].mean()) <= 1
        assert group[ID].str[-6:].astype(int).mean() == pytest.approx(501, abs=100)
    assert dataset.read_fold(output, "val").columns == list(schema.SHIPMENT_COLUMNS)
    assert (output / "quarantine").read_table().count() == 5


def test_folds_depend_on_seed_but_not_row_order(train, many_tasks):
    folds_df = splits.stratified_split(train.select(ID, LABEL), 42)
    assert_same_rows(
        splits.stratified_split(
            train.repartition(5, schema.VALUE).select(ID, LABEL), 42
        ),
        folds_df,
    )
    assert (
        splits.stratified_split(train.select(ID, LABEL), 43).subtract(folds_df).count()
        > 500
    )


def test_invalid_split_raises_before_writing_output(train, output):
    with pytest.raises(ValueError, match="strategy"):
        dataset.build_splits(train, output, "alphabetical")
    with pytest.raises(InvalidDataError, match="empty"):
        dataset.write_folds(train, output, "time")
    assert not output.exists()


def test_cross_validation_folds_are_balanced_within_each_label(train, many_tasks):
    folds_pdf = splits.stratified_kfold(train.select(ID, LABEL), 3, 42).toPandas()
    sizes = pd.crosstab(folds_pdf[LABEL], folds_pdf["cv_fold"])
    assert sizes.shape == (2, 3) and sizes.to_numpy().sum() == 1500
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1


def test_resampling_draws_uniformly_with_replacement(spark, train):
    samples_pdf = splits.resample(
        train.select(ID), create_local_df(spark, [(1,), (2,)], "seed int"), 1500
    ).toPandas()
    for _, batch in samples_pdf.groupby("seed"):
        assert sorted(batch["draw_no"]) == list(range(1500))
        assert batch[ID].nunique() / 1500 == pytest.approx(1 - math.exp(-1), abs=0.04)
    assert samples_pdf[ID].nunique() / 1500 == pytest.approx(1 - math.exp(-2), abs=0.04)


def test_detects_fold_overlap_and_label_leakage(train):
    with pytest.raises(LeakageError, match="1 shipment"):
        leakage.require_disjoint_folds(
            leakage.build_fold_manifest({"train": train, "val": train.limit(1)})
        )
    inventory_df = leakage.build_leakage_inventory(
        train.withColumns({schema.EXPEDITED: col(LABEL), schema.HOUR: lit(9)})
    )
    rows_by_feature = {row.feature: row for row in inventory_df.collect()}
    assert {name for name, row in rows_by_feature.items() if row.suspect} == {
        schema.EXPEDITED,
        LABEL,
    }
    assert (
        rows_by_feature[schema.HOUR].abs_pearson is None
        and rows_by_feature[schema.HOUR].abs_spearman is None
    )


def test_fold_fingerprints_are_distinct(spark, tiny_tables):
    rows = fold_fingerprints(spark, tiny_tables).collect()
    assert {row.fold for row in rows} == set(schema.FOLDS)
    assert len({row.fingerprint for row in rows}) == 3
