"""Tests that sliced windows, quantiles and salted joins match their standard equivalents on skewed data."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from shiftguard.operators import joins, ordering
from shiftguard.operators.quantiles import (
    compute_medians,
    percentile_levels,
    summarize_column,
)
from shiftguard.runtime import create_local_df, materialize
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(0)
    keys = (
        ["hot"] * 700 + [None] * 150 + ["single"] + [f"key{i % 30}" for i in range(149)]
    )
    rows = zip(keys, rng.permutation(1000).tolist(), rng.integers(0, 40, 1000).tolist())
    return materialize(
        create_local_df(spark, rows, "key string, serial int, amount bigint")
    )


def test_hot_key_is_distributed_across_slices(skewed):
    by_value_df = ordering.slice_by_value(skewed, "serial")
    for sliced_df in (ordering.slice_by_range(skewed, ["key", "serial"]), by_value_df):
        assert (
            sliced_df.groupBy(ordering.SLICE).count().agg(F.max("count")).first()[0]
            < 250
        )
    assert "Exchange" not in by_value_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals(skewed, by):
    window = Window.partitionBy(*by)
    running_total = F.sum("amount").over(window.orderBy(desc("serial")))
    group_total = F.sum("amount").over(window)
    expected_df = skewed.withColumns(
        {"amount_total": group_total, "amount_through": running_total}
    )
    assert_same_rows(
        ordering.running_totals(skewed, by, "serial", ["amount"], descending=True),
        expected_df,
    )


def test_group_totals(skewed):
    expected_df = skewed.withColumn(
        "amount_total", F.sum("amount").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        ordering.with_group_totals(skewed, ["key"], "serial", ["amount"]), expected_df
    )


def test_positions_match_row_number_in_column_and_hash_order(skewed):
    window = Window.partitionBy("key")
    row_hash = xxhash64("serial")
    group_size = count("*").over(window).alias("group_size")
    for actual_df, sort_key in [
        (ordering.with_positions(skewed, ["key"], ["serial"]), "serial"),
        (
            ordering.with_shuffled_positions(skewed, ["key"], row_hash, "serial"),
            row_hash,
        ),
    ]:
        position = (row_number().over(window.orderBy(sort_key)) - 1).alias("position")
        assert_same_rows(actual_df, skewed.select("*", position, group_size))


def test_previous_value_matches_lag_across_slices_with_nulls(skewed):
    value = when(col("amount") > 10, col("amount"))
    expected_df = skewed.withColumn(
        "previous", lag(value).over(Window.partitionBy("key").orderBy("serial"))
    )
    assert_same_rows(
        ordering.with_previous_value(skewed, ["key"], ["serial"], value), expected_df
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    ordering.top_n_per_group(skewed, ["key"], ["serial"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_quantiles_interpolate_like_numpy(skewed):
    percentiles = (0, 10, 50, 99, 100)
    levels = percentile_levels("p{}", *percentiles)
    rows = skewed.collect()
    for group in summarize_column(skewed, ["key"], "amount", levels).collect():
        values = [row.amount for row in rows if row.key == group.key]
        assert [group[name] for name in levels] == pytest.approx(
            np.percentile(values, percentiles)
        )
        assert (group.n, group.mean_value) == (
            len(values),
            pytest.approx(np.mean(values)),
        )


def test_medians_ignore_non_finite_values(spark):
    rows = [(1.0, None), (4.0, np.nan), (np.inf, None), (np.nan, None)]
    assert compute_medians(
        create_local_df(spark, rows, "a double, b double"), ["a", "b"]
    ) == {"a": 2.5, "b": 0.0}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("key3", 2), ("absent", 3), (None, 4)],
        "key string, extra int",
    )
    assert not joins.is_broadcastable(lookup_df)
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_duplicate_hot_key_rows(spark, skewed):
    lookup_df = create_local_df(spark, [("hot", 1)], "key string, extra int")
    joined_df = joins.salted_join(skewed.select("key"), lookup_df, ["key"])
    assert joined_df.select(spark_partition_id()).distinct().count() >= 4


def test_only_hot_keys_are_selected_for_replication(spark):
    keys_df = spark.range(900).selectExpr("IF(id < 300, -1, id % 40) AS key")
    assert joins._find_hot_keys(keys_df) == {-1: 6}


def test_empty_input(spark, skewed):
    empty_df = skewed.limit(0)
    assert ordering.running_totals(empty_df, ["key"], "serial", ["amount"]).count() == 0
    assert joins.salted_join(empty_df, skewed.select("key"), ["key"]).count() == 0
