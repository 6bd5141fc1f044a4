"""Partitioning and Arrow conversion helpers for running NumPy code in Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASE_TASK_COUNT = 8
MAX_ROWS_PER_TASK = 250_000


def task_count(
    row_count: int, min_rows_per_task: int, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> int:
    """Return the task count: a few tasks for small tables, fixed-size tasks for larger ones.

    The count is independent of cluster size, so a seeded model is reproducible on any cluster.
    """
    return max(
        2,
        min(BASE_TASK_COUNT, row_count // min_rows_per_task),
        row_count // max_rows_per_task,
    )


def repartition_by_id(
    df: DataFrame,
    row_count: int,
    min_rows_per_task: int,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Hash-partition by ``id`` into ``task_count`` partitions, for expensive per-row work.

    The layout depends only on the ids, so seeded sampling is deterministic across runs and retries.
    """
    num_partitions = task_count(row_count, min_rows_per_task, max_rows_per_task)
    return df.repartition(num_partitions, "id").sortWithinPartitions("id")


def to_column_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert null-free Arrow data to a matrix of shape (columns, rows)."""
    return np.stack([column.to_numpy() for column in table.columns])


def iter_column_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[np.ndarray]:
    """Regroup Arrow batches into ``to_column_matrix`` blocks of about ``block_size`` records."""
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(to_column_matrix(batch))
        pending_rows += batch.num_rows
        if pending_rows >= block_size:
            yield np.concatenate(pending, axis=1)
            pending, pending_rows = [], 0
    if pending_rows:
        yield np.concatenate(pending, axis=1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, up to rounding."""
    distances = x @ (-2 * y.T)
    distances += (y**2).sum(axis=1)
    distances += (x**2).sum(axis=1)[:, None]
    return np.maximum(distances, 0.0, out=distances)
