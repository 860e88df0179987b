"""Builders for synthetic shipment test data. No real shipment data is used."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftguard import schema
from shiftguard.runtime import materialize


def make_shipments(n, seed, period=0):
    """Generate valid labelled shipments. Completeness and discrepancies are the only predictors of the label."""
    rng = np.random.default_rng(seed)
    value = rng.uniform(100, 20_000, n).round(2)
    weight = rng.uniform(20, 900, n).round(1)
    completeness = rng.uniform(0.4, 1, n).round(3)
    discrepancies = rng.integers(0, 4, n)
    shipments = pd.DataFrame(
        {
            schema.ID: [f"TST-{seed}-{i:06d}" for i in range(n)],
            schema.DATE: [f"2025-01-{1 + i * 28 // n:02d}" for i in range(n)],
            schema.PERIOD: period,
            schema.VALUE: value,
            schema.WEIGHT: weight,
            schema.RATIO: (value / weight).round(4),
            **{
                name: rng.choice(schema.RULES[name].vocabulary, n)
                for name in schema.CATEGORICAL_FEATURES
            },
            schema.COMPLETENESS: completeness,
            schema.DOCUMENTS: rng.integers(0, 12, n).astype(float),
            schema.DISCREPANCIES: discrepancies,
            schema.HISTORY: rng.integers(0, 60, n).astype(float),
            schema.RARITY: rng.uniform(0, 1, n).round(3),
            schema.DEVIATION: rng.uniform(-1, 1, n).round(4),
            schema.HOUR: rng.integers(0, 24, n),
            schema.EXPEDITED: (rng.random(n) < 0.15).astype(int),
            schema.LABEL: (
                rng.logistic(size=n) < 0.6 - 6 * completeness + 0.8 * discrepancies
            ).astype(int),
        }
    )
    for name in schema.OPTIONAL_FEATURES:
        shipments.loc[rng.random(n) < 0.03, name] = np.nan
    return shipments


def make_batch(shipments, feed, batch_no, **overrides):
    """Build a live batch from ``shipments``, with event and arrival times in week ``batch_no``."""
    event_time = pd.Timestamp("2025-09-01 06:00", tz="UTC") + pd.Timedelta(
        weeks=batch_no - 1
    )
    timestamps = {
        "event_time": event_time,
        "arrived_at": event_time + pd.Timedelta(hours=1),
    }
    return shipments.assign(feed=feed, batch_no=batch_no, **(timestamps | overrides))


def to_arrow_table(pdf, table_name):
    """Convert a pandas DataFrame to Arrow using the named input table's schema. NaN becomes null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema.TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pandas(
        pdf, arrow_schema, preserve_index=False
    ).replace_schema_metadata()


def to_spark_df(spark, pdf, table_name):
    """Convert a pandas DataFrame to a materialized Spark DataFrame with the named input table's schema."""
    return materialize(
        spark.createDataFrame(to_arrow_table(pdf, table_name)).coalesce(2)
    )
