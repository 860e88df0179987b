"""How boosted trees would do if they were cut after any number of trees, from one scan of labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, try_divide, when

from shiftguard.functions.features import with_model_inputs
from shiftguard.models.boosted import BoostedModel, sigmoid, term_matrix
from shiftguard.operators.labels import has_valid_label
from shiftguard.schema import LABEL

_PARTIAL_SUMS_SCHEMA = "group string, label long, trees long, n long, loss double, squared_error double, flagged double"


def _compute_partial_sums(
    model: BoostedModel, df: DataFrame, group_col: str, threshold: float
) -> DataFrame:
    """Compute partial metric sums per group, class and tree count, evaluating each tree once per row."""
    grid, trees = model.grid, model.trees

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = grid.cells(term_matrix(batch["terms"], grid))
            labels = batch["label"].to_numpy()
            groups = batch["group"].dictionary_encode(null_encoding="encode")
            unique_keys, _, key_indices, counts = np.unique_all(
                2 * groups.indices.to_numpy().astype(np.int64) + labels
            )
            keys = {
                "group": groups.dictionary.take(unique_keys // 2),
                "label": unique_keys % 2,
            }
            log_odds = np.zeros(len(labels))
            for tree in range(len(trees)):
                log_odds += trees[tree : tree + 1].log_odds(grid, cells)
                scores = sigmoid(log_odds)
                metrics = {
                    "loss": np.logaddexp(0, np.where(labels, -log_odds, log_odds)),
                    "squared_error": (scores - labels) ** 2,
                    "flagged": scores >= threshold,
                }
                sums = {
                    name: np.bincount(key_indices, values)
                    for name, values in metrics.items()
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "trees": np.full(len(unique_keys), tree + 1),
                        "n": counts,
                        **sums,
                    }
                )

    labelled_df = with_model_inputs(df.filter(has_valid_label()))
    inputs_df = labelled_df.select(
        col(group_col).cast("string"), col(LABEL).cast("int"), model.preprocessor.values
    )
    return inputs_df.toDF("group", "label", "terms").mapInArrow(
        aggregate_batches, _PARTIAL_SUMS_SCHEMA
    )


def learning_curve(
    model: BoostedModel, df: DataFrame, group_col: str, threshold: float = 0.5
) -> DataFrame:
    """Compute losses and classification metrics at ``threshold`` per ``group_col`` (cast to string) and tree count.

    ``balanced_log_loss`` weights both classes equally, as in training, and is null for single-class groups.
    ``is_best`` flags its minimum in each group, with ties going to the fewest trees. Rows whose label is not 0 or 1
    are ignored.
    """

    def sum_for_class(label: int, col_name: str) -> Column:
        return F.sum(when(col("label") == label, col(col_name)).otherwise(0))

    negative_loss, positive_loss = (
        try_divide(sum_for_class(label, "loss"), sum_for_class(label, "n"))
        for label in (0, 1)
    )
    curve_df = (
        _compute_partial_sums(model, df, group_col, threshold)
        .groupBy(col("group").alias(group_col), col("trees").cast("int").alias("trees"))
        .agg(
            F.sum("n").alias("n"),
            (F.sum("loss") / F.sum("n")).alias("log_loss"),
            ((negative_loss + positive_loss) / 2).alias("balanced_log_loss"),
            (F.sum("squared_error") / F.sum("n")).alias("brier_score"),
            (F.sum("flagged") / F.sum("n")).alias("review_rate"),
            try_divide(sum_for_class(1, "flagged"), F.sum("flagged")).alias(
                "precision_positive"
            ),
            try_divide(sum_for_class(1, "flagged"), sum_for_class(1, "n")).alias(
                "recall_positive"
            ),
        )
    )
    is_min_loss = (
        row_number().over(
            Window.partitionBy(group_col).orderBy("balanced_log_loss", "trees")
        )
        == 1
    )
    return curve_df.withColumn(
        "is_best", is_min_loss & col("balanced_log_loss").isNotNull()
    )
