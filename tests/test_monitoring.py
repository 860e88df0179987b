"""Monitoring test helpers and tests for the label store."""

import datetime
import os
from dataclasses import replace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from shiftguard import schema
from shiftguard.plans.labels import LabelStore
from shiftguard.runtime import create_local_df
from tests.builders import to_spark_df, make_shipments

BASELINE_SHIPMENTS = make_shipments(1500, seed=1)
# A slightly higher null rate in route_rarity triggers a single low-severity warning.
SHIPMENTS_WITH_NULLS = BASELINE_SHIPMENTS.assign(
    route_rarity=BASELINE_SHIPMENTS[schema.RARITY].mask(BASELINE_SHIPMENTS.index < 110)
)


def live(spark, *batches):
    return to_spark_df(spark, pd.concat(batches), "monitored_shipments")


def make_outcomes_df(spark, *outcomes):
    start = datetime.datetime(2025, 9, 1, tzinfo=datetime.UTC)
    rows = [
        (outcome_id, shipment_id, start + datetime.timedelta(day), label)
        for outcome_id, shipment_id, day, label in outcomes
    ]
    return create_local_df(spark, rows, schema.TABLE_SCHEMAS["review_outcomes"])


def statuses(df):
    return {(row.feed, row.batch_no): row.status for row in df.collect()}


def corrupt_parquet_data(path):
    """Zero a Parquet file's data, preserving its footer, size and timestamps so only row reads detect the corruption."""
    original_stat = path.stat()
    content = path.read_bytes()
    path.write_bytes(
        content[-8 - int.from_bytes(content[-8:-4], "little") :].rjust(
            len(content), b"\0"
        )
    )
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_merge_ignores_stale_and_duplicate_outcomes(spark, output):
    store = LabelStore(output)
    late_df = make_outcomes_df(
        spark,
        (4, "a", 1, 0),
        (5, "b", 5, 0),
        (6, "a", 9, None),
        (7, "c", 1, 2),
        (7, "c", 1, 2),
    )
    store.merge(make_outcomes_df(spark, (1, "a", 5, 1), (2, "b", 5, 1)))
    store.merge(late_df)
    listing_before_replay = (output / "labels").children()
    store.merge(late_df)
    assert (output / "labels").children() == listing_before_replay
    assert sorted(store.labels().drop("reviewed_at").collect()) == [
        ("a", 1, 1),
        ("b", 5, 0),
    ]
    assert sorted(row.outcome_id for row in store.quarantined().collect()) == [6, 7]
