"""Shadow-score live traffic with challenger models to measure the impact of replacing the champion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, count, count_if, inline

from shiftguard.models.release import Release
from shiftguard.models.scorer import Scorer
from shiftguard.operators.joins import salted_join
from shiftguard.operators.labels import get_latest_labels
from shiftguard.operators.reshape import record
from shiftguard.runtime import materialize
from shiftguard.schema import BATCH_KEY, FLAG, ID, LABEL, SCORE
from shiftguard.sources.location import Location

_CHALLENGER_PREDICTIONS_SCHEMA = "array<struct<model_version: string, challenger_score: double, challenger_flags: boolean>>"


def _score_with_challengers(
    batches: DataFrame, champion: Scorer, challengers: Sequence[Release]
) -> DataFrame:
    """Return the champion's score and flag for each live row, plus an array of all challenger predictions."""
    scored = champion.score(batches).withColumnsRenamed(
        {SCORE: "champion_score", FLAG: "champion_flags"}
    )
    scored = scored.withColumn("opinions", array().cast(_CHALLENGER_PREDICTIONS_SCHEMA))
    for challenger in challengers:
        is_flagged = col(SCORE) >= challenger.threshold
        prediction = record(
            model_version=challenger.model_version,
            challenger_score=col(SCORE),
            challenger_flags=is_flagged,
        )
        scored = (
            challenger.model.score(scored)
            .withColumn("opinions", concat("opinions", array(prediction)))
            .drop(SCORE)
        )
    return scored.select(ID, *BATCH_KEY, "champion_score", "champion_flags", "opinions")


def run_shadow_scoring(
    batches: DataFrame,
    review_outcomes: DataFrame,
    champion: Scorer,
    challengers: Sequence[Release],
    output: Location,
) -> DataFrame:
    """Compare each challenger's flags with the champion's per feed, counting the true positives gained and lost.

    Each model uses its own threshold. Rows are scored in a single scan and joined to their labels once, regardless of
    the number of challengers. Writes the returned ``comparison`` and the row-level ``disagreements``.
    """
    labels = get_latest_labels(review_outcomes).select(ID, LABEL)
    labelled = materialize(
        salted_join(
            _score_with_challengers(batches, champion, challengers),
            labels,
            [ID],
            "left",
        )
    )
    prediction_pairs = labelled.select("*", inline("opinions")).drop("opinions")
    champion_flag = col("champion_flags")
    challenger_flag = col("challenger_flags")
    is_positive = col(LABEL) == 1
    comparison = prediction_pairs.groupBy("feed", "model_version").agg(
        count("*").alias("n_rows"),
        count_if(champion_flag & challenger_flag).alias("n_both"),
        count_if(champion_flag & ~challenger_flag).alias("n_champion_only"),
        count_if(challenger_flag & ~champion_flag).alias("n_challenger_only"),
        count_if(~champion_flag & ~challenger_flag).alias("n_neither"),
        (
            1000 * (count_if(challenger_flag) - count_if(champion_flag)) / count("*")
        ).alias("workload_change_per_1000"),
        count(LABEL).alias("n_labelled"),
        count_if(is_positive & challenger_flag & ~champion_flag).alias(
            "positives_gained"
        ),
        count_if(is_positive & champion_flag & ~challenger_flag).alias(
            "positives_lost"
        ),
    )
    return output.write_tables(
        comparison=comparison,
        disagreements=prediction_pairs.filter(champion_flag != challenger_flag),
    )["comparison"]
