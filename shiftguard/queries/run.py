"""Execution context for a query: inputs, output directory and settings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shiftguard.models.scorer import Scorer
from shiftguard.operators.drift import DriftReference
from shiftguard.operators.splits import select_period_fold
from shiftguard.plans.dataset import read_fold
from shiftguard.runtime import map_concurrently, materialize, ensure_min_partitions
from shiftguard.schema import FEATURES, FLAG, ID, SCORE, SHIPMENT_COLUMNS
from shiftguard.settings import DEFAULTS, Settings
from shiftguard.sources.location import Location
from shiftguard.sources.tables import (
    read_stored_columns,
    read_table,
    stream_table,
    get_table_location,
)

Option = str | Settings | None
Query = Callable[..., DataFrame]


def fails_when(condition: str) -> Callable[[Query], Query]:
    """Mark a query so its command fails if any row matches ``condition``. All results are written first."""

    def decorator(query: Query) -> Query:
        query.failure = condition
        return query

    return decorator


@dataclass(frozen=True)
class QueryContext:
    """Resolves the inputs and output location of a query.

    ``output`` is the results directory and defaults to a new directory under ``spark.checkpoint.dir``.
    ``model`` is the path to a saved model that overrides the champion in ``linear_models``. ``splits`` is
    the path to a saved split that overrides the period-based split of ``shipments``.
    """

    spark: SparkSession
    tables: str
    output: str | None = None
    settings: Settings = DEFAULTS
    model: str | None = None
    splits: str | None = None

    @cached_property
    def folder(self) -> Location:
        """The output directory for this run."""
        return (
            Location(self.spark, self.output)
            if self.output
            else Location.scratch(self.spark, "shiftguard")
        )

    @cached_property
    def champion(self) -> Scorer:
        """The model used to score shipments, cached on first access."""
        if self.model:
            return Scorer.load(Location(self.spark, self.model))
        return Scorer.champion_of(self.table("linear_models"))

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.tables, name)

    def text_table(self, name: str) -> DataFrame:
        """Read a text-heavy input table, repartitioning if needed since parsing costs more than the shuffle."""
        return ensure_min_partitions(self.table(name))

    def raw_shipments(self, path: str | None) -> DataFrame:
        """Read ``shipments``, or the Parquet table at ``path``, with its stored schema."""
        source = (
            Location(self.spark, path)
            if path
            else get_table_location(self.spark, self.tables, "shipments")
        )
        return source.read_table()

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(self.spark, self.tables, name)

    def lazy_fold(
        self, name: str, columns: Sequence[str] = SHIPMENT_COLUMNS
    ) -> DataFrame:
        """Return the ID and ``columns`` of the train, val or test fold, unmaterialized for single-pass use."""
        if self.splits:
            return read_fold(Location(self.spark, self.splits), name).select(
                *dict.fromkeys((ID, *columns))
            )
        return select_period_fold(
            self.table("shipments"), name, columns, self.settings.split
        )

    def fold(self, name: str, columns: Sequence[str] = SHIPMENT_COLUMNS) -> DataFrame:
        """Return :meth:`lazy_fold`, materialized if needed so validation and deduplication run only once."""
        fold_df = self.lazy_fold(name, columns)
        return fold_df if self.splits else materialize(fold_df)

    def folds(self, *names: str) -> list[DataFrame]:
        """Load the named folds concurrently, with all shipment columns."""
        return map_concurrently(self.spark, self.fold, names)

    def live_batches(self) -> DataFrame:
        """Read ``monitored_shipments`` with only the features present in its stored schema."""
        return ensure_min_partitions(
            read_stored_columns(self.spark, self.tables, "monitored_shipments")
        )

    def training_features(self, features: Sequence[str] = FEATURES) -> DataFrame:
        """Select the columns in ``features`` that are present in the training set."""
        if self.splits:
            return self.lazy_fold("train", features).drop(ID)
        shipments_df = read_stored_columns(self.spark, self.tables, "shipments")
        available_features = [name for name in features if name in shipments_df.columns]
        return select_period_fold(
            shipments_df, "train", available_features, self.settings.split
        ).drop(ID)

    def feature_reference(self, features: Sequence[str]) -> DriftReference:
        """Build a drift reference from :meth:`training_features`."""
        return DriftReference.of(
            materialize(self.training_features(features)),
            self.settings.monitoring.psi_bins,
        )

    def score_reference(self) -> DriftReference:
        """Build a drift reference from the champion's scores and review flags on the training set."""
        scored_df = self.champion.score(self.lazy_fold("train", FEATURES)).select(
            SCORE, FLAG
        )
        return DriftReference.of(
            materialize(scored_df), self.settings.monitoring.psi_bins
        )
