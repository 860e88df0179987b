"""Check that quantiles and ranking metrics from sorted runs match reference results for any range partitioning."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from shiftguard.operators import quantiles, ranking
from tests.compare import assert_same_rows


def test_column_quantiles_are_exact_across_many_ranges(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_TASK_ROWS", 2000)
    columns = {
        "spread": "sin(id)",
        "tied": "IF(id % 9 = 0, id, -0.0D)",
        "gappy": "nullif(id % 5, 2)",
        "odd": "'inf'",
    }
    df = spark.range(12_000, numPartitions=3).selectExpr(
        *(f"double({sql}) {name}" for name, sql in columns.items())
    )
    probabilities = [Fraction(step, 7) for step in range(8)]
    pdf = df.toPandas()
    *finite_results, non_finite_result = quantiles.compute_column_quantiles(
        df, list(map(col, columns)), probabilities
    )
    assert non_finite_result == []
    for name, actual in zip(columns, finite_results):
        assert actual == pytest.approx(
            np.nanquantile(pdf[name], list(map(float, probabilities))), rel=1e-9
        )


@pytest.mark.parametrize("by", [["model"], []])
def test_ranking_metrics_are_independent_of_range_bounds(spark, many_tasks, by):
    outcomes_df = spark.range(900, numPartitions=3).selectExpr(
        "nullif(string(id % 4), '3') AS model",
        "CASE id % 4 WHEN 0 THEN 0.5D WHEN 1 THEN abs(sin(id)) ELSE nullif(id % 11, 7) / 10 END AS score",
        "IF(id % 4 = 2, 0, id % 3) AS positives",
        "bigint(id % 3 != 1) AS negatives",
    )
    expected = (
        ranking.ranking_metrics(outcomes_df.withColumn("all", lit(0)), [*by, "all"])
        .drop("all")
        .toArrow()
    )
    for bounds in ([], [-1.0, 0.2, 0.5, 0.50001, 7.0]):
        assert_same_rows(ranking.ranking_metrics(outcomes_df, by, bounds), expected)
