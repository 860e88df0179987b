"""Queries for searching past training runs and selecting champion models.

``recorded`` is an ``experiment_training_run`` output directory to read instead of ``experiment_runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from shiftguard.queries.run import Option, QueryContext
from shiftguard.sources.location import Location
