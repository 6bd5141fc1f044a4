"""Persisted group statistics, so new clicks can be processed without rescanning historical logs."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.functions.logic import all_not_null
from clickodds.functions.times import time_parts
from clickodds.operators.features import GroupAggregate
from clickodds.operators.group_features import group_by_keys, aggregate_groups
from clickodds.operators.skew import join_lookups, measured_bytes
from clickodds.session import BROADCAST_BYTES, run_concurrently
from clickodds.sources.batch_tables import KeyedTable
from clickodds.sources.buckets import BUCKET_COLUMN, bucket_by_keys, filter_by_keys
from clickodds.sources.folders import OutputFolder
from clickodds.sources.parquet import write_table
from clickodds.sources.scratch import materialize


class StoredGroupStats:
    """Bucketed lookup tables of statistics precomputed from a click log, one per key set."""

    def __init__(self, tables: dict[tuple[str, ...], DataFrame]):
        self.tables = tables

    @cached_property
    def _bytes(self) -> int:
        return sum(map(measured_bytes, self.tables.values()))

    @classmethod
    def save(
        cls, clicks: DataFrame, aggregates: Sequence[GroupAggregate], output: str
    ) -> "StoredGroupStats":
        spark, clicks = clicks.sparkSession, clicks.withColumns(time_parts())
        aggs_by_keys = group_by_keys(aggregates)
        with OutputFolder(spark, output).publish(keys=list(aggs_by_keys)) as version:

            def write_stats(keys: tuple[str, ...]) -> DataFrame:
                bucketed = bucket_by_keys(
                    aggregate_groups(clicks, aggs_by_keys[keys]), keys
                )
                table = write_table(bucketed, version / _table_name(keys))
                require_unique_keys(table, keys)
                return table

            tables = run_concurrently(
                spark, *(partial(write_stats, keys) for keys in aggs_by_keys)
            )
        return cls(dict(zip(aggs_by_keys, tables)))

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "StoredGroupStats":
        version = OutputFolder(spark, output).latest()
        key_sets = map(tuple, version.note["keys"])
        return cls(
            {keys: spark.read.parquet(version / _table_name(keys)) for keys in key_sets}
        )

    def attach_to(self, clicks: DataFrame, every_group: bool = False) -> DataFrame:
        """Add calendar columns to the clicks and left join the statistics (null for unseen groups).

        The total table size is measured once. Above the broadcast threshold, the tables are first
        filtered to the join keys in ``clicks``, so a small batch shuffles little data. Set
        ``every_group`` to skip that filter when the clicks cover all groups, for example when the
        tables were computed from the same clicks.
        """
        clicks = clicks.withColumns(time_parts())
        if self._bytes <= BROADCAST_BYTES.get(clicks.sparkSession):
            for keys, table in self.tables.items():
                clicks = clicks.join(
                    F.broadcast(table.drop(BUCKET_COLUMN)), list(keys), "left"
                )
            return clicks
        if every_group:
            return join_lookups(
                clicks,
                {
                    keys: table.drop(BUCKET_COLUMN)
                    for keys, table in self.tables.items()
                },
            )
        lookups = {}
        for keys, table in self.tables.items():
            distinct_keys = clicks.select(*keys).distinct()
            lookups[keys] = materialize(
                filter_by_keys(table, distinct_keys, keys).drop(BUCKET_COLUMN)
            )
        return join_lookups(clicks, lookups)


def require_unique_keys(table: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if a lookup table has duplicate keys, which would fan out a join."""
    duplicate = table.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(f"a key occurs more than once: {duplicate.asDict()}")


class RunningGroupStats:
    """Incrementally updated click count, and mean and variance of calendar columns, per group.

    The table stores exact integer sums, so the result is independent of batch order. Clicks with
    a null key are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        keys: Sequence[str],
        fields: Sequence[str] = ("hour", "day"),
    ):
        self.table = KeyedTable(spark, output, keys)
        self.keys = list(keys)
        self.fields = list(fields)

    def apply(self, batch_id: str, clicks: DataFrame) -> None:
        """Merge a batch of clicks into the totals, unless ``batch_id`` was already applied."""
        if self.table.has(batch_id):
            return
        measures = {"click_count": F.lit(1)}
        for name in self.fields:
            value = time_parts()[name].cast("bigint")
            measures |= {f"{name}_sum": value, f"{name}_squares": value * value}
        sum_exprs = [F.sum(name).alias(name) for name in measures]
        valid_clicks = clicks.filter(all_not_null(self.keys)).withColumns(measures)
        updates = valid_clicks.groupBy(*self.keys).agg(*sum_exprs)
        if not self.table.is_empty():
            batch_totals = materialize(updates)
            stored_totals = self.table.read(only=batch_totals)
            updates = (
                batch_totals.unionByName(stored_totals)
                .groupBy(*self.keys)
                .agg(*sum_exprs)
            )
        self.table.upsert(updates, batch_id)

    def read(self) -> DataFrame:
        """Return the keys, ``click_count``, and ``mean_`` and ``var_`` columns for each field."""
        moments = [moment for name in self.fields for moment in _moments(name)]
        return self.table.read().select(*self.keys, "click_count", *moments)


def _table_name(keys: tuple[str, ...]) -> str:
    return "by_" + "_".join(keys)


def _moments(name: str) -> tuple[Column, Column]:
    """Return the mean and sample variance columns for a field.

    The variance numerator uses exact decimal arithmetic, so it is never negative.
    """
    n = F.col("click_count")
    total = F.col(f"{name}_sum")
    decimal_type = "decimal(18, 0)"
    numerator = (
        n.cast(decimal_type) * F.col(f"{name}_squares")
        - total.cast(decimal_type) * total
    )
    variance = F.try_divide(numerator.cast("double"), n.cast("double") * (n - 1))
    return (total / n).alias(f"mean_{name}"), variance.alias(f"var_{name}")
