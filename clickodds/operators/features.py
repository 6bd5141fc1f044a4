"""The kinds of feature that a click can take from its group.

A feature only declares its group and its arithmetic; ``group_features.add_features`` decides how
to run it. It is null for a click that has a null in one of its ``keys``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pandas.api.typing import DataFrameGroupBy
from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from clickodds.functions.numbers import fast_round
from clickodds.functions.times import SECONDS_PER_DAY, within_day
from clickodds.schema import CODE_COLUMNS

# Columns with 65,536 different values at most.
LOW_CARDINALITY_COLUMNS = (*CODE_COLUMNS, "hour", "day", "month", "wday")

Scope = Callable[[Column], Column]


@dataclass(frozen=True)
class Feature(ABC):
    name: str
    keys: tuple[str, ...]

    @abstractmethod
    def over_group(self, order: tuple[str, ...]) -> Column:
        """The feature as a window expression, for groups that fit one task."""

    def sort_key(self, order: tuple[str, ...]) -> tuple[str, ...]:
        """The row order that ``over_group`` needs."""
        return self.keys


class FrameFeature(ABC):
    """A feature that a task can also compute on a frame of integers."""

    @abstractmethod
    def over_frame(self, clicks: pd.DataFrame, groups: DataFrameGroupBy) -> pd.Series:
        """The feature of ``clicks`` that hold each of their ``groups`` whole and in order."""


@dataclass(frozen=True)
class GroupAggregate(Feature):
    """A value that all clicks of a group share."""

    @abstractmethod
    def formula(self, scope: Scope) -> Column:
        """The value, with ``scope`` applied to each aggregate function in it."""

    def aggregate(self) -> Column:
        """The statistic as a named ``groupBy`` aggregate."""
        return self.formula(lambda function: function).alias(self.name)

    def over_group(self, order):
        return self.formula(
            lambda function: function.over(Window.partitionBy(*self.keys))
        )


@dataclass(frozen=True)
class Count(GroupAggregate, FrameFeature):
    """The group's clicks, or with ``value`` those of them where that column is known."""

    value: str | None = None

    def formula(self, scope):
        return scope(F.count(self.value or F.lit(1)))

    def over_frame(self, clicks, groups):
        return groups[self.value or self.keys[0]].transform("count")


@dataclass(frozen=True)
class Mean(GroupAggregate, FrameFeature):
    value: str

    def formula(self, scope):
        return scope(F.avg(self.value))

    def over_frame(self, clicks, groups):
        return groups[self.value].transform("mean")


@dataclass(frozen=True)
class Max(GroupAggregate):
    value: str

    def formula(self, scope):
        return scope(F.max(self.value))


@dataclass(frozen=True)
class Variance(GroupAggregate, FrameFeature):
    """Sample variance; null below two values, 0 if all are equal."""

    value: str

    def formula(self, scope):
        return scope(F.var_samp(self.value)) * _is_non_constant(self.value, scope).cast(
            "int"
        )

    def over_frame(self, clicks, groups):
        return groups[self.value].transform("var")


@dataclass(frozen=True)
class Skewness(GroupAggregate):
    """Bias-corrected skewness to 9 decimals; null below three values, 0 if all are equal."""

    value: str

    def formula(self, scope):
        n = scope(F.count(self.value)).cast("double")
        uncorrected = F.when(
            _is_non_constant(self.value, scope), scope(F.skewness(self.value))
        ).otherwise(0)
        return F.when(
            n >= 3, fast_round(uncorrected * F.sqrt(n * (n - 1)) / (n - 2), 9)
        )


@dataclass(frozen=True)
class DistinctCount(GroupAggregate, FrameFeature):
    """The exact number of different known values."""

    value: str

    def formula(self, scope):
        return scope(F.count_distinct(self.value))

    def sort_key(self, order):
        return (
            self.keys
            if self.value in LOW_CARDINALITY_COLUMNS
            else (*self.keys, self.value)
        )

    def over_group(self, order):
        """Windows cannot count distinct values, but they can gather a few of them, or rank many."""
        group = Window.partitionBy(*self.keys)
        if self.value in LOW_CARDINALITY_COLUMNS:
            return F.size(F.collect_set(self.value).over(group)).cast("bigint")
        ranks = F.max(F.dense_rank().over(group.orderBy(self.value))).over(group)
        has_null = F.max(F.col(self.value).isNull()).over(group)
        return (ranks - has_null.cast("int")).cast("bigint")

    def over_frame(self, clicks, groups):
        return groups[self.value].transform("nunique")


@dataclass(frozen=True)
class SequenceFeature(Feature):
    """A value that depends on the clicks before or after this one in its group.

    A busy group is cut into consecutive slices. Each slice is reduced to a ``summary``, the
    summaries give each slice its ``carry`` from the others, and ``resolve`` combines the carry with
    the clicks of the slice itself.

    Clicks follow the table's order, unless ``first_by`` names columns that take precedence.
    """

    first_by: tuple[str, ...] = field(default=(), kw_only=True)

    @abstractmethod
    def summary(self, order_key: Column) -> Column:
        """The aggregate that other slices need to know about a slice."""

    @abstractmethod
    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        """What a slice takes over from the summaries of its group's other slices."""

    @abstractmethod
    def resolve(self, clicks: WindowSpec, carry: Column) -> Column:
        """The feature's value; ``carry`` is null where other slices add nothing."""

    def order(self, table_order: tuple[str, ...]) -> tuple[str, ...]:
        return (*self.first_by, *table_order)

    def sort_key(self, order):
        return (*self.keys, *self.order(order))

    def over_group(self, order):
        return self.resolve(
            Window.partitionBy(*self.keys).orderBy(*self.order(order)), F.lit(None)
        )


@dataclass(frozen=True)
class LookbackFeature(SequenceFeature):
    """A sequence feature that needs only a summary of the past, and so also suits a stream."""

    @abstractmethod
    def continued(self, past: Column, recent: Column) -> Column:
        """A value or summary over recent clicks, extended by the summary of all before them."""


@dataclass(frozen=True)
class RunningCount(LookbackFeature, FrameFeature):
    """The number of earlier clicks in the group."""

    def summary(self, order_key):
        return F.count(F.lit(1))

    def carry(self, summary, slices):
        return F.sum(summary).over(slices) - summary

    def resolve(self, clicks, carry):
        return self.continued(carry, F.row_number().over(clicks).cast("bigint") - 1)

    def continued(self, past, recent):
        return F.coalesce(past, F.lit(0)) + recent

    def over_frame(self, clicks, groups):
        return groups.cumcount()


@dataclass(frozen=True)
class PreviousValue(LookbackFeature):
    """A never-null column's value on the group's previous click; null on its first."""

    value: str

    def summary(self, order_key):
        return F.max_by(self.value, order_key)

    def carry(self, summary, slices):
        return F.lag(summary).over(slices)

    def resolve(self, clicks, carry):
        return self.continued(carry, F.lag(self.value).over(clicks))

    def continued(self, past, recent):
        return F.coalesce(recent, past)


@dataclass(frozen=True)
class PreviousGap(SequenceFeature, FrameFeature):
    """Signed seconds since the group's previous click, with ``wrap_day`` modulo one day."""

    value: str = "epoch_seconds"
    wrap_day: bool = False

    def summary(self, order_key):
        return F.max_by(self.value, order_key)

    def carry(self, summary, slices):
        return F.lag(summary).over(slices)

    def resolve(self, clicks, carry):
        gap = F.col(self.value) - F.coalesce(F.lag(self.value).over(clicks), carry)
        return within_day(gap) if self.wrap_day else gap

    def over_frame(self, clicks, groups):
        gap = clicks[self.value] - groups[self.value].shift()
        return gap % SECONDS_PER_DAY if self.wrap_day else gap


@dataclass(frozen=True)
class NextGap(SequenceFeature, FrameFeature):
    """Signed seconds to the group's next click, with ``wrap_day`` modulo one day.

    The last click measures to the epoch second ``horizon``, or gets null without one.
    """

    value: str = "epoch_seconds"
    wrap_day: bool = False
    horizon: int | None = None

    def summary(self, order_key):
        return F.min_by(self.value, order_key)

    def carry(self, summary, slices):
        return F.lead(summary).over(slices)

    def resolve(self, clicks, carry):
        following = F.coalesce(
            F.lead(self.value).over(clicks), carry, F.lit(self.horizon)
        )
        gap = following - F.col(self.value)
        return within_day(gap) if self.wrap_day else gap

    def over_frame(self, clicks, groups):
        following = groups[self.value].shift(-1).astype("Int64")
        if self.horizon is not None:
            following = following.fillna(self.horizon)
        gap = following - clicks[self.value]
        return gap % SECONDS_PER_DAY if self.wrap_day else gap


def _is_non_constant(value: str, scope: Scope) -> Column:
    """Moments merged from several tasks carry rounding noise, so they cannot tell this exactly."""
    return scope(F.min(value)) < scope(F.max(value))
