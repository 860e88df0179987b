"""Tests for the checks a saved model must pass before use. All faults are injected deliberately."""

from dataclasses import replace

import pytest

from shiftguard import schema
from shiftguard.errors import ModelRejectedError
from shiftguard.models.recipes import ForestRecipe
from shiftguard.models.release import Release
from shiftguard.models.scorer import Scorer
from shiftguard.operators.leakage import compute_manifest_overlap
from shiftguard.plans.releases import (
    run_release_trials,
    get_release_folder,
    verify_release,
)
from shiftguard.plans.shadow import run_shadow_scoring
from shiftguard.plans.training import train_model
from shiftguard.runtime import create_local_df
from tests import brute_force
from tests.builders import to_spark_df, make_batch, make_shipments


def ids(spark, shipment_ids):
    return create_local_df(
        spark, [(shipment_id,) for shipment_id in shipment_ids], "shipment_id string"
    )


def test_only_intact_release_scores_and_rerun_does_not_overwrite_it(
    champion, val, output
):
    invalid_release = Release(champion.model, "../odd name", threshold=1.0)
    run_release_trials([champion], val, output)
    rows = run_release_trials(
        [replace(champion, threshold=0.9), invalid_release], val, output
    ).collect()
    scores = brute_force.linear_scores(val.toPandas(), champion.model)
    assert {
        row.trial: row[2:]
        for row in rows
        if row.model_version == champion.model_version
    } == {
        "intact": (
            "ready",
            600,
            (scores >= champion.threshold).sum(),
            pytest.approx(scores.mean()),
        ),
        "no_record": ("unavailable", 0, 0, None),
        "zero_threshold": ("bad_threshold", 0, 0, None),
        "halved_threshold": ("threshold_mismatch", 0, 0, None),
        "edited_model": ("checksum_mismatch", 0, 0, None),
    }
    assert (
        invalid_release.model_version,
        "edited_model",
        "bad_threshold",
        0,
        0,
        None,
    ) in rows
    assert (
        verify_release(get_release_folder(output, champion.model_version), val)
        .first()
        .verdict
        == "ready"
    )
    with pytest.raises(ModelRejectedError, match="bad_threshold"):
        verify_release(get_release_folder(output, invalid_release.model_version), val)


def test_load_rejects_modified_tree_files(spark, train, output):
    train_model(ForestRecipe(trees=1, depth=1), train, output)
    nodes_path = (output.current() / "ensemble" / "data").path
    spark.read.parquet(nodes_path).limit(0).write.parquet(nodes_path, mode="append")
    with pytest.raises(ModelRejectedError, match="checksum_mismatch"):
        Scorer.load(output)


def test_manifest_overlap_counts_distinct_ids(spark):
    folds = {"train": ["a", "a", "b", None], "val": ["b", "Z"], "test": ["a", "t"]}
    rows = [
        (fold, shipment_id)
        for fold, shipment_ids in folds.items()
        for shipment_id in shipment_ids
    ]
    datasets = {
        "mixed": ids(spark, ["a", "a", "b", "Z", "t", "new", None]),
        "empty": ids(spark, []),
    }
    manifest_df = create_local_df(spark, rows, schema.TABLE_SCHEMAS["split_manifest"])
    assert sorted(compute_manifest_overlap(datasets, manifest_df).collect()) == [
        ("empty", 0, 0, 0, 0, 0, [], True),
        ("mixed", 5, 2, 2, 3, 1, ["Z", "a", "b"], False),
    ]


def test_shadow_scoring_counts_and_writes_disagreements(spark, champion, output):
    shipments_pdf = make_shipments(3, seed=1).iloc[[0, 0, 1, 2]]
    live_df = to_spark_df(
        spark, make_batch(shipments_pdf, "hub", 1), "monitored_shipments"
    )
    outcome_rows = [
        (1, "TST-1-000000", None, 0),
        (2, "TST-1-000000", None, 1),
        (3, "TST-1-000001", None, 0),
    ]
    outcomes_df = create_local_df(
        spark, outcome_rows, schema.TABLE_SCHEMAS["review_outcomes"]
    )
    never_flags = replace(champion, threshold=1.0)
    always_flags = Release(champion.model, "always", threshold=0.0)
    assert (
        run_shadow_scoring(live_df, outcomes_df, never_flags, [], output).collect()
        == []
    )
    comparison_df = run_shadow_scoring(
        live_df, outcomes_df, never_flags, [always_flags], output
    )
    assert comparison_df.collect() == [("hub", "always", 4, 0, 0, 4, 0, 1000, 3, 2, 0)]
    assert spark.read.parquet((output / "disagreements").path).count() == 4
