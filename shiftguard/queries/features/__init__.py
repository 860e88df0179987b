"""Feature engineering, preprocessing, class weights and the rule-based score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftguard.functions.draws import KeyedRandom
from shiftguard.functions.features import interaction_features, with_model_inputs
from shiftguard.models.preprocessing import Preprocessor
from shiftguard.operators import splits
from shiftguard.operators.validation import get_valid_shipments
from shiftguard.plans.training import fit_preprocessing
from shiftguard.queries.run import Option, QueryContext
from shiftguard.runtime import materialize
from shiftguard.schema import BATCH_KEY, FEATURES, ID, LABEL, LOG_VALUE, OFF_HOURS


def engineered_features(
    spark: SparkSession, tables: str, **options: Option
) -> DataFrame:
    """Compute the two derived features and seven interaction features for each valid shipment."""
    ctx = QueryContext(spark, tables, **options)
    interaction_cols = interaction_features()
    features_df = with_model_inputs(
        get_valid_shipments(ctx.table("shipments"), FEATURES)
    )
    return features_df.withColumns(interaction_cols).select(
        ID, LOG_VALUE, OFF_HOURS, *interaction_cols
    )


def preprocessing_fit(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Fit imputation values, scaling parameters and category levels on the training set and save them."""
    ctx = QueryContext(spark, tables, **options)
    return fit_preprocessing(ctx.fold("train", FEATURES), ctx.folder)


def design_matrix(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Build the design matrix for live shipments using a preprocessor fitted on the training set."""
    ctx = QueryContext(spark, tables, **options)
    return Preprocessor.fit(ctx.fold("train", FEATURES)).design(
        ctx.table("monitored_shipments"), [ID, *BATCH_KEY]
    )


def class_weights(spark: SparkSession, tables: str, **options: Option) -> DataFrame:
    """Compute class weights from the training labels to correct for class imbalance."""
    ctx = QueryContext(spark, tables, **options)
    return splits.compute_class_weights(ctx.lazy_fold("train", [LABEL]))
