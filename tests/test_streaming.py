"""Check that streaming results match batch results for any input split, even after a micro-batch fails midway."""

import datetime
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from shiftguard import schema
from shiftguard.operators.category_drift import count_categories, compute_category_drift
from shiftguard.operators.drift import (
    DriftReference,
    compute_binned_feature_drift,
    compute_drift_metrics,
    score_drift,
)
from shiftguard.plans.serving import score_requests
from shiftguard.sources.commit_log import KeyedTable
from shiftguard.sources.location import Location
from shiftguard.sources.tables import read_table, stream_table
from shiftguard.streaming.alerts import AlertPersistence
from shiftguard.streaming.combining import deduplicate_within_chunks
from shiftguard.streaming.drift import WINDOW_KEY, CategoryDrift, NumericDrift
from shiftguard.streaming.job import StreamJob
from shiftguard.streaming.ladder import build_quantile_summaries
from shiftguard.streaming.performance import LabelledPerformance
from shiftguard.streaming.scoring import RequestScoring
from shiftguard.streaming.tallies import RunningDrift, ShardStats, compute_shard_stats
from tests.compare import assert_same_rows

LIVE_TABLE = "monitored_shipments"


def run_with_restart(job, input_dir, **batches_by_table):
    """Run ``job`` on each table's first micro-batch, inject a failure during the second, then restart it.

    The first micro-batch's input files and persisted changes are temporarily corrupted before the second
    runs, so the job can only recover their data from Spark's state store.
    """
    spark = job.output.spark

    def failing_update(*_):
        raise RuntimeError("stopped on purpose")

    def run_job():
        return job.run(
            *(stream_table(spark, str(input_dir), name) for name in batches_by_table)
        )

    for batch_id in (0, 1):
        for name, batches in batches_by_table.items():
            (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                batches[batch_id],
                input_dir / f"{name}.parquet" / f"delivery-{batch_id}.parquet",
            )
        if batch_id:
            first_batch_paths = [
                *input_dir.glob("*/delivery-0.parquet"),
                *Path(job.output.path).glob("changes/*/*.parquet"),
            ]
            original_contents = [path.read_bytes() for path in first_batch_paths]
            for path in first_batch_paths:
                path.write_bytes(b"unreadable")
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                patch.setattr(job, "update", failing_update)
                run_job()
        result_df = run_job()
    for path, content in zip(first_batch_paths, original_contents):
        path.write_bytes(content)
    assert list((job.output / "changes").commits()) == [0, 1]
    return result_df


def split_shuffled_halves(root, table_name, overlap=0):
    table = pq.read_table(f"{root}/{table_name}.parquet")
    indices = np.random.default_rng(0).permutation(len(table))
    midpoint = len(table) // 2
    return table.take(indices[: midpoint + overlap]), table.take(indices[midpoint:])


@pytest.fixture(scope="module")
def reference(train, champion):
    return DriftReference.of(champion.score(train))


@pytest.fixture(scope="module")
def weekly(spark, tiny_tables):
    week_start = expr(
        "date_add(DATE '1970-01-05', 7 * int((unix_seconds(event_time) - 4 * 86400) div (7 * 86400)))"
    )
    return (
        read_table(spark, tiny_tables, LIVE_TABLE)
        .dropna(subset="event_time")
        .withColumn("week_start", week_start)
    )


def test_redelivered_requests_are_scored_once(
    spark, tiny_tables, champion, output, tmp_path
):
    job = RequestScoring(output, champion)
    result_df = run_with_restart(
        job,
        tmp_path,
        score_requests=split_shuffled_halves(tiny_tables, "score_requests", 20),
    )
    requests_df = read_table(spark, tiny_tables, "score_requests")
    scores_df = score_requests(requests_df, champion, output / "batch")
    assert_same_rows(job.scores.read(), scores_df)
    assert_same_rows(
        job.quarantine.read(), (output / "batch" / "refused_requests").read_table()
    )
    expected_ids_df = (
        requests_df.where("endpoint <> '/explain'").select("request_id").distinct()
    )
    assert_same_rows(result_df.select("request_id"), expected_ids_df)
    totals = result_df.agg(
        F.sum("n_scored"), F.sum("n_flagged"), F.max("max_review_score")
    ).first()
    assert (
        totals
        == scores_df.agg(count("*"), F.sum(schema.LABEL), F.max(schema.SCORE)).first()
    )


def test_numeric_drift_matches_batch(tiny_tables, reference, weekly, output, tmp_path):
    batches = split_shuffled_halves(tiny_tables, LIVE_TABLE)
    result_df = run_with_restart(
        NumericDrift(output, reference), tmp_path, monitored_shipments=batches
    )
    assert_same_rows(
        result_df,
        compute_binned_feature_drift(weekly, WINDOW_KEY, reference).select(
            *result_df.columns
        ),
    )


def test_category_drift_matches_batch(tiny_tables, reference, weekly, output, tmp_path):
    batches = split_shuffled_halves(tiny_tables, LIVE_TABLE)
    result_df = run_with_restart(
        CategoryDrift(output, reference), tmp_path, monitored_shipments=batches
    )
    counts_df = count_categories(weekly, WINDOW_KEY, schema.CATEGORICAL_FEATURES)
    assert_same_rows(
        result_df,
        compute_category_drift(counts_df, WINDOW_KEY, reference.categories).select(
            *result_df.columns
        ),
    )


def test_running_stream_picks_up_new_files(spark, tiny_tables, output, tmp_path):
    (tmp_path / "drift_reports.parquet").mkdir()
    job = AlertPersistence(output)
    query = job.start(
        stream_table(spark, str(tmp_path), "drift_reports"), interval="1 second"
    )
    try:
        reports = pq.read_table(f"{tiny_tables}/drift_reports.parquet").slice(0, 1)
        pq.write_table(reports, tmp_path / "upload.parquet")
        (tmp_path / "upload.parquet").rename(
            tmp_path / "drift_reports.parquet" / "delivery.parquet"
        )
        # Wait twice: a trigger that listed the directory just before the file arrived may end the first wait.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 1


def test_outcomes_join_shipments_regardless_of_arrival_order(
    spark, tiny_tables, champion, output, tmp_path
):
    table_names = (LIVE_TABLE, "review_outcomes")
    batches_by_table = {
        name: split_shuffled_halves(tiny_tables, name) for name in table_names
    }
    result_df = run_with_restart(
        LabelledPerformance(output, champion), tmp_path, **batches_by_table
    )
    single_batch_job = LabelledPerformance(output / "at once", champion)
    assert_same_rows(
        result_df,
        single_batch_job.run(
            *(stream_table(spark, tiny_tables, name) for name in table_names)
        ),
    )


class AllDriftMetricsJob(StreamJob):
    def __init__(self, output, drift):
        super().__init__(output)
        metrics_ddl = ", ".join(
            f"{name} double" for name in schema.FEATURE_DRIFT_METRICS
        )
        self.drift = drift
        self.table = KeyedTable(
            output / "measures",
            f"feed string, feature string, {metrics_ddl}",
            ["feed", "feature"],
        )

    def prepare(self, shipments_df):
        return self.drift.summaries(shipments_df)

    def update(self, changes_df, batch_id):
        self.table.upsert(self.drift.measures(changes_df), batch_id)

    def result(self):
        return self.table.read()


@pytest.mark.parametrize("max_rungs", [20, 100_000])
def test_merged_shard_stats_match_all_batch_metrics(
    spark, tiny_tables, train, output, tmp_path, max_rungs
):
    degenerate_columns = {
        schema.EXPEDITED: lit(0),
        schema.HISTORY: lit(None).cast("double"),
    }
    reference = DriftReference.of(
        train.withColumns(degenerate_columns).replace("rail", None, schema.MODE)
    )
    job = AllDriftMetricsJob(
        output, RunningDrift(["feed"], reference, n_shards=3, max_rungs=max_rungs)
    )
    result_df = run_with_restart(
        job,
        tmp_path,
        monitored_shipments=split_shuffled_halves(tiny_tables, LIVE_TABLE),
    )
    expected_df = compute_drift_metrics(
        read_table(spark, tiny_tables, LIVE_TABLE), ["feed"], reference
    ).select(*result_df.columns)
    assert_same_rows(result_df, expected_df)


def test_window_state_size_is_bounded(reference):
    quantile_summary = build_quantile_summaries(reference)[0]
    batches = np.random.default_rng(0).uniform(0, 25_000, (10, 1, 50_000))
    merged = ShardStats.merged(
        [
            next(compute_shard_stats(values, 0, [quantile_summary], n_shards=1))
            for values in batches
        ]
    )
    assert merged.cells["n"].sum() == 500_000 and len(merged.cells) <= 2 * 1500 + 1


def test_rows_are_deduplicated_before_shuffle(spark):
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS key", "-id AS version"
    )
    deduplicated_rows = (
        deduplicate_within_chunks(df, ["key"], ["version"])
        .where("key IS NULL")
        .collect()
    )
    assert deduplicated_rows == [(None, 0, 10_000, 0), (None, -30_000, 10_000, 0)]


def test_bytes_read_per_micro_batch_do_not_grow(
    spark, tiny_tables, champion, tmp_path, monkeypatch
):
    requests = pq.read_table(f"{tiny_tables}/score_requests.parquet").slice(0, 20)
    rng = np.random.default_rng(2)
    (input_dir := tmp_path / "score_requests.parquet").mkdir()
    for batch_id in range(30):
        rekeyed_requests = requests.set_column(
            0, "request_id", pa.array(rng.integers(0, 2**62, len(requests)))
        )
        pq.write_table(rekeyed_requests, input_dir / f"delivery-{batch_id}.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    # Disable vectored reads because Hadoop's file system statistics don't count them.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    job = RequestScoring(Location(session, str(tmp_path / "output")), champion)
    get_fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics
    original_update = job.update
    cumulative_bytes = []

    def instrumented_update(changes_df, epoch_id):
        original_update(changes_df, epoch_id)
        cumulative_bytes.append(sum(stats.getBytesRead() for stats in get_fs_stats()))

    monkeypatch.setattr(job, "update", instrumented_update)
    job.run(stream_table(session, str(tmp_path), "score_requests", files_per_trigger=1))
    bytes_per_trigger = np.diff(cumulative_bytes)
    assert len(cumulative_bytes) == 30 and 0 < np.median(
        bytes_per_trigger[-7:]
    ) < 1.1 * np.median(bytes_per_trigger[:7])
