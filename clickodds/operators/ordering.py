"""Global row numbers and lags, without sorting the whole table in a single partition.

The table is range-partitioned into similarly sized slices at sampled boundary keys. Each slice is
an ordinary window partition, and only a count or a single row is passed from one slice to the
next. The boundaries are literals in the query plan, so a retried task sees the same slices.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from clickodds.session import (
    DEFAULT_SEED,
    bounded_task_count,
    repartition_by_row_count,
    shuffle_partitions,
)

SLICE_COLUMN = "_slice"
SLICES_PER_PARTITION = 4
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20
EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class TableOrder:
    """The global ascending order of a table by ``columns``, which must form a unique key.

    Slices are sized for at least ``min_tasks`` tasks (by default, one per shuffle partition), and
    for more if the table is large.
    """

    def __init__(
        self, table: DataFrame, columns: Sequence[str], min_tasks: int | None = None
    ):
        self.table = table
        self.min_tasks = min_tasks
        self.columns = tuple(columns)
        self.key = F.struct(*self.columns)
        self._within_slice = Window.partitionBy(SLICE_COLUMN).orderBy(*self.columns)

    @cached_property
    def row_count(self) -> int:
        return self.table.count()

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID: the number of boundaries below its key.

        A binary search computes the ID one bit at a time. Each step embeds only the boundaries it
        can compare against, so every boundary appears in the query plan once.
        """
        slice_id = F.col(SLICE_COLUMN)
        df = df.withColumns({"_key": self.key, SLICE_COLUMN: F.lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = self._keys(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            above_midpoint = F.get(midpoints, slice_id) < F.col("_key")
            df = df.withColumn(
                SLICE_COLUMN, 2 * slice_id + F.when(above_midpoint, 1).otherwise(0)
            )
        return df.drop("_key")

    def numbered(self, name: str) -> DataFrame:
        """Return the table with consecutive, zero-based row numbers."""
        return self._with_position(self.table, name)

    def with_total_before(self, value_col: str, name: str) -> DataFrame:
        """Add the running total of the integer column ``value_col``, excluding the current row."""
        offset = _lookup_by_slice(self._totals_before(F.sum(value_col)))
        local_sum = F.sum(value_col).over(self._within_slice) - F.col(value_col)
        return (
            self.sliced(self.table)
            .withColumn(name, offset + local_sum)
            .drop(SLICE_COLUMN)
        )

    def between(self, start: int, stop: int, name: str) -> DataFrame:
        """Return the numbered rows in ``[start, stop)``, sorting only the slices that hold them."""
        first_slice = self._slice_at(start)
        last_slice = self._slice_at(stop - 1)
        # Predicate pushdown does not work on the struct key, so also filter on its first column.
        df, first_col = self.table, self.columns[0]
        if first_slice > 0:
            lower = self._one_key(self._cuts[first_slice - 1])
            df = df.filter(
                lower[first_col].isNull() | (F.col(first_col) >= lower[first_col])
            )
            df = df.filter(self.key > lower)
        if 0 <= last_slice < len(self._cuts):
            upper = self._one_key(self._cuts[last_slice])
            df = df.filter(
                F.col(first_col).isNull() | (F.col(first_col) <= upper[first_col])
            )
            df = df.filter(self.key <= upper)
        return self._with_position(df, name).filter(
            F.col(name).between(start, stop - 1)
        )

    def among_first(self, n: int) -> Column:
        """Return a predicate matching exactly the first ``n`` rows; sorts only one slice."""
        if n <= 0 or n >= self.row_count:
            return F.lit(n > 0)
        last_key_df = self.between(n - 1, n, "_position").select(
            F.to_json(self.key, EXACT_JSON)
        )
        return self.key <= self._one_key(json.loads(last_key_df.collect()[0][0]))

    def with_previous(self, df: DataFrame, value_col: str, name: str) -> DataFrame:
        """Add ``value_col`` lagged by one row. ``df`` must contain every row of the table.

        Each boundary row is the last of its slice, so it is copied into the next slice to supply
        the lag. The copy is then dropped.
        """
        slice_id = F.col(SLICE_COLUMN)
        is_boundary = F.get(self._keys(self._cuts), slice_id) == self.key
        target_slice = F.explode(
            F.when(is_boundary, F.array(slice_id, slice_id + 1)).otherwise(
                F.array(slice_id)
            )
        )
        window = Window.partitionBy("_visited").orderBy(*self.columns)
        exploded = self.sliced(df).withColumn("_visited", target_slice)
        return (
            repartition_by_row_count(exploded, self.row_count, "_visited")
            .withColumn(name, F.lag(value_col).over(window))
            .filter(F.col("_visited") == slice_id)
            .drop(SLICE_COLUMN, "_visited")
        )

    def _with_position(self, df: DataFrame, name: str) -> DataFrame:
        position = (
            _lookup_by_slice(self._offsets)
            + F.row_number().over(self._within_slice)
            - 1
        )
        return self.sliced(df).withColumn(name, position).drop(SLICE_COLUMN)

    @cached_property
    def _key_type(self) -> DataType:
        return self.table.select(*self.columns).schema

    @cached_property
    def _cuts(self) -> list[dict]:
        """Slice boundaries: evenly spaced keys from a sample sized only by the slice count."""
        spark = self.table.sparkSession
        min_partitions = self.min_tasks or shuffle_partitions(spark)
        num_partitions = max(min_partitions, bounded_task_count(spark, self.row_count))
        sample_size = SAMPLES_PER_SLICE * min(
            SLICES_PER_PARTITION * num_partitions, MAX_SLICES
        )
        sample = self.table.select(*self.columns).sample(
            fraction=min(1.0, sample_size / max(self.row_count, 1)), seed=DEFAULT_SEED
        )
        boundaries = F.filter(
            F.sort_array(F.collect_list(self.key)),
            lambda _, index: index % SAMPLES_PER_SLICE == 0,
        )
        return json.loads(sample.agg(F.to_json(boundaries, EXACT_JSON)).first()[0])

    def _keys(self, keys: list[dict]) -> Column:
        return _nested_literal(keys, ArrayType(self._key_type))

    def _one_key(self, key: dict) -> Column:
        return _nested_literal(key, self._key_type)

    @cached_property
    def _offsets(self) -> list[int]:
        """The number of rows before each slice."""
        return self._totals_before(F.count(F.lit(1)))

    def _totals_before(self, agg_expr: Column) -> list[int]:
        totals = dict(
            self.sliced(self.table).groupBy(SLICE_COLUMN).agg(agg_expr).collect()
        )
        return list(
            accumulate((totals.get(i, 0) for i in range(len(self._cuts))), initial=0)
        )

    def _slice_at(self, position: int) -> int:
        return bisect_right(self._offsets, position) - 1


def _lookup_by_slice(values: list[int]) -> Column:
    return F.get(_nested_literal(values, "array<bigint>"), F.col(SLICE_COLUMN))


def _nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses once regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type, EXACT_JSON)
