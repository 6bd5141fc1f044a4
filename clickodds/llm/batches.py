"""Running NumPy code over a table in batches of bounded size, and the array steps it shares."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working arrays are tens of times larger than their text, and this keeps them near the CPU.
BATCH_BYTES = 2**20
VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())

Columns = Mapping[str, np.ndarray | pa.Array | list]


def map_batches(
    table: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Turn every non-empty batch of about ``batch_bytes`` into the columns of ``schema``."""
    return map_tasks(
        table, lambda batches: map(transform, batches), schema, batch_bytes
    )


def map_tasks(
    table: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """As ``map_batches``, for work that carries state from one batch of a task to the next."""
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in split_batch(batch, batch_bytes))
        for columns in transform(parts):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_fields)

    return table.mapInArrow(in_batches, fields)


def split_batch(
    batch: pa.RecordBatch, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts and arrays exceed ``batch_bytes`` by one row at most."""
    sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in VARIABLE_WIDTH_TYPES:
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // batch_bytes)
    )
    for start, stop in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, followed by their total."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of runs of these lengths: the number of its run, and its place there."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before them, and the first."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks all but one of every group of equal keys, and marks all keys of such groups."""
    order = np.argsort(keys)
    follows_equal = ~run_start_mask(keys[order])
    is_extra, is_repeated = np.empty((2, len(keys)), bool)
    is_extra[order], is_repeated[order] = follows_equal, follows_equal | np.roll(
        follows_equal, -1
    )
    return is_extra, is_repeated


def range_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Marks the places below ``length`` that lie in at least one half-open range."""
    edges = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(edges[:length]) > 0


def count_per_segment(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of marks between each offset and the next."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), offsets))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The values between each offset and the next, as a column of arrays."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the values between each offset and the next, as a binary column."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binaries(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``to_binaries``, for a column of strings or binaries without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
