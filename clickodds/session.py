"""Spark session setup, tuning settings and helpers for running jobs concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SEED = 17


@dataclass(frozen=True)
class Setting:
    """An integer Spark config option that affects execution but not results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: keys with fewer rows are never split across tasks.
HOT_KEY_ROWS = Setting("spark.clickodds.hotKeyRows", 100_000)
# Target number of rows per task for full sorts and groupings.
TASK_ROWS = Setting("spark.clickodds.taskRows", 250_000)
# Row count at which features over many groupings switch from window functions to frames.
FRAME_ROWS = Setting("spark.clickodds.frameRows", 1_000_000)
# Maximum measured size, in bytes, at which a table is broadcast rather than shuffled.
BROADCAST_BYTES = Setting("spark.clickodds.broadcastBytes", 64 * 2**20)
# Maximum number of independent Spark jobs, such as a model's folds, to run concurrently.
CONCURRENT_JOBS = Setting("spark.clickodds.concurrentJobs", 5)

SESSION_DEFAULTS = {
    "spark.app.name": "clickodds",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single feature set stage generates more classes than the default cache limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.config(map={**SESSION_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, used to size slices, salts and ranges."""
    aqe_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_count or spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``TASK_ROWS`` rows per task.

    If more than one is needed, return at least the default parallelism so every core is used.
    """
    num_tasks = math.ceil(row_count / TASK_ROWS.get(spark))
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def repartition_by_row_count(table: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``row_count`` to bound task size.

    Spark never exceeds its configured partition count and coalesces partitions by compressed size,
    which greatly underestimates the memory narrow rows need once sorted and widened.
    """
    num_tasks = bounded_task_count(table.sparkSession, row_count)
    return (
        table.repartition(num_tasks, *keys)
        if num_tasks > 1
        else table.repartition(*keys)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS.get(spark)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits, keeping its lineage to recompute lost blocks."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


@contextmanager
def shared(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy the broadcast variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def create_small_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow to avoid a Python task per partition."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
