"""Tests for materializing intermediate results in the shared directory."""

from shiftguard.runtime import materialize, materialize_with_stats, get_shared_dir


def get_estimated_bytes(df):
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def test_materialize_with_stats_resets_size_estimate_after_repeated_joins(spark):
    df = spark.range(100, numPartitions=1)
    for _ in range(3):
        df = materialize(df.join(df, "id"))
    with_stats_df = materialize_with_stats(df)
    assert (
        get_estimated_bytes(df) > 10**20 and get_estimated_bytes(with_stats_df) < 10**5
    )
    assert sorted(row.id for row in with_stats_df.collect()) == list(range(100))
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in with_stats_df.inputFiles()
    )
    assert materialize_with_stats(df.limit(0)).collect() == []
