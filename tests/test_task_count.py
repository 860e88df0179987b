"""Check that the partition count scales with the row count to keep task size bounded."""

from shiftguard.runtime import compute_num_partitions


def test_rows_per_task_stay_bounded(spark):
    assert (
        compute_num_partitions(spark, 0, 250_000)
        == compute_num_partitions(spark, 1000, 250_000)
        == 1
    )
    assert all(
        10**power / compute_num_partitions(spark, 10**power, 250_000) <= 250_000
        for power in range(5, 12)
    )
