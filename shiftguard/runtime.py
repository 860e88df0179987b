"""Spark helpers for session setup, checkpointing, partitioning, collecting results and running concurrent jobs."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftguard.errors import InvalidDataError, ShiftguardError

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Plans over 15 features generate methods too large to JIT-compile, and more classes than the codegen cache holds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
MAX_CONCURRENT_JOBS = 16

_MIN_ROWS_PER_TASK = 25_000

_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for CLI jobs. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("shiftguard").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise ShiftguardError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="shiftguard-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint that survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_stats(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back with accurate size statistics.

    Use instead of :func:`materialize` for iterative joins. A checkpoint inherits its plan's size estimate, which for a
    join is the product of both sides. The estimate compounds each iteration until planning takes longer than any job.
    """
    spark = frame.sparkSession
    path = f"{get_shared_dir(spark)}/pass-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(spark: SparkSession, n_rows: int, max_rows: int) -> int:
    """Return a partition count that targets at most ``max_rows`` each and uses all cores unless the input is small."""
    min_partitions = min(
        2 * spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(n_rows / max_rows), min_partitions, 1)


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Use before expensive per-row processing."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if frame.rdd.getNumPartitions() >= parallelism
        else frame.repartition(parallelism)
    )


def build_schema(
    frame: DataFrame, columns: Sequence[str], extra_fields_ddl: str
) -> StructType:
    """Build a schema from the given ``columns`` of ``frame``, followed by the fields in ``extra_fields_ddl``."""
    return StructType(
        [
            *(frame.schema[name] for name in columns),
            *StructType.fromDDL(extra_fields_ddl),
        ]
    )


def create_local_df(
    spark: SparkSession,
    rows: Iterable[Sequence[Any] | dict[str, Any]],
    schema: str | StructType,
) -> DataFrame:
    """Create a small DataFrame from sequences or dicts, with size statistics available to the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising an error instead of truncating if there are more than ``limit``."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InvalidDataError(f"Expected at most {limit} {description}")
    return rows


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, running independent Spark jobs concurrently. Preserves order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
