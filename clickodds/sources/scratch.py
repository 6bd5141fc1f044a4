"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickodds.sources.parquet import write_table
from clickodds.sources.paths import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; only a local session may lack it."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="clickodds-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory, deleted when its ``scratch_scope`` or the application exits."""
    temp_dir = TemporaryFolder(spark, checkpoint_root(spark))
    if (cleanup_stack := _cleanup.get()) is not None:
        cleanup_stack.callback(temp_dir.remove)
    return temp_dir.location


def materialize(table: DataFrame, numbered: bool = False) -> DataFrame:
    """Materialize a table in a scratch directory so that scans and size estimates are cheap."""
    return write_table(
        table, f"{scratch_folder(table.sparkSession)}/table", numbered=numbered
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Results must be written elsewhere first."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield
