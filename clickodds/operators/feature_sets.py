"""The three standard feature sets. None of them uses the label."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickodds.functions.times import time_parts
from clickodds.operators.features import (
    Count,
    DistinctCount,
    Feature,
    Mean,
    NextGap,
    PreviousGap,
    RunningCount,
    Variance,
)
from clickodds.operators.group_features import CHUNK, FOLD, add_features
from clickodds.operators.ordering import TableOrder
from clickodds.operators.roles import UNION_ORDER
from clickodds.schema import CODE_COLUMNS
from clickodds.sources.scratch import materialize

# Far-future sentinel timestamp (epoch seconds) used when there is no next click.
NO_NEXT_CLICK = 3_000_000_000


@dataclass(frozen=True)
class FeatureSet:
    """A set of passthrough columns, group features and ``shifts`` (features lagged by one row)."""

    name: str
    plain: tuple[str, ...]
    features: tuple[Feature, ...]
    shifts: Mapping[str, str] = field(default_factory=dict, hash=False)
    order_by: tuple[str, ...] = UNION_ORDER

    @property
    def predictors(self) -> tuple[str, ...]:
        return (*self.plain, *(feature.name for feature in self.features), *self.shifts)

    def by_time(self) -> "FeatureSet":
        """Return a copy that orders by click time, for logs that are not chronological."""
        return replace(
            self, name=f"{self.name}_by_time", order_by=("click_time", *self.order_by)
        )

    def add_to(self, clicks: DataFrame) -> DataFrame:
        """Add all calendar columns and this set's features to the clicks."""
        df = add_features(
            clicks.withColumns(time_parts()), self.features, self.order_by
        )
        order = TableOrder(clicks, self.order_by)
        for name, source in self.shifts.items():
            df = order.with_previous(df, source, name)
        return df

    @property
    def suits_joint_folds(self) -> bool:
        """Whether lag features of holdout and test clicks are independent of training clicks."""
        by_name = {feature.name: feature for feature in self.features}
        return all(
            isinstance(feature, NextGap) and feature.order(self.order_by) == UNION_ORDER
            for feature in map(by_name.get, self.shifts.values())
        )

    def add_to_folds(
        self, train: DataFrame, shared: DataFrame, folds: int
    ) -> DataFrame:
        """Compute ``add_to`` for each ``fold`` of ``train`` unioned with the ``shared`` clicks.

        The shared clicks are shuffled, sorted and lagged once, regardless of the number of folds.
        """
        if not self.suits_joint_folds:
            raise ValueError(f"the shifts of {self.name} must be computed fold by fold")
        shared = shared.withColumn(CHUNK, F.lit(folds + 1))
        clicks = (
            train.withColumnRenamed(FOLD, CHUNK)
            .unionByName(shared)
            .withColumns(time_parts())
        )
        feature_names = (*(feature.name for feature in self.features), *self.shifts)
        if self.shifts:
            df = self._add_shifts_first(clicks, folds)
        else:
            df = add_features(clicks, self.features, self.order_by, folds=folds)
        return df.select(*clicks.drop(CHUNK).columns, *feature_names, FOLD)

    def _add_shifts_first(self, clicks: DataFrame, folds: int) -> DataFrame:
        """Compute the lag features once for all folds, then add the remaining features.

        Only the first shared click needs a per-fold lag: it follows the fold's last training click.
        """
        lag_sources = [f for f in self.features if f.name in self.shifts.values()]
        other_features = [f for f in self.features if f not in lag_sources]
        is_shared = F.col(CHUNK) > folds
        base = (
            add_features(clicks, lag_sources, self.order_by, folds=folds)
            .filter(~is_shared | (F.col(FOLD) == 1))
            .withColumn("_own", F.struct(CHUNK, *(f.name for f in lag_sources)))
        )
        base = TableOrder(clicks, (CHUNK, *self.order_by)).with_previous(
            base, "_own", "_before"
        )
        prev = F.col("_before")
        is_first = ~prev[CHUNK].eqNullSafe(F.col(CHUNK))
        lag_cols = {
            name: F.when(~is_first, prev[source])
            for name, source in self.shifts.items()
        }
        base = base.withColumns(
            {**lag_cols, "_first": is_first, "_end": F.when(is_first, prev)}
        )
        base = materialize(base.drop(FOLD, "_own", "_before"))

        chunk_ends = base.filter(F.col("_end").isNotNull()).select("_end.*").collect()
        df = add_features(base.drop("_end"), other_features, self.order_by, folds=folds)
        for name, source in self.shifts.items():
            fold_lags = (
                F.when(F.col(FOLD) == row[CHUNK], row[source]) for row in chunk_ends
            )
            boundary_lag = F.when(
                is_shared & F.col("_first"), F.coalesce(*fold_lags, F.col(name))
            )
            df = df.withColumn(name, boundary_lag.otherwise(F.col(name)))
        return df


def build_feature_table(
    clicks: DataFrame, *features: Feature, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the ``order_by`` key columns and the given features for every click."""
    features_df = add_features(clicks.withColumns(time_parts()), features, order_by)
    return features_df.select(*order_by, *(feature.name for feature in features))


HOURLY_CLICKS = Count("qty", ("ip", "day", "hour"))
IP_APP_COUNT = Count("ip_app_count", ("ip", "app"))
IP_APP_OS_COUNT = Count("ip_app_os_count", ("ip", "app", "os"))
IP_APP_OS_VAR = Variance("ip_app_os_var", ("ip", "app", "os"), "hour")
NEXT_CLICK = NextGap("nextclick", ("ip", "app", "os", "device"), horizon=NO_NEXT_CLICK)

BASIC = FeatureSet(
    "basic",
    plain=(*CODE_COLUMNS, "hour", "day", "wday"),
    features=(HOURLY_CLICKS, IP_APP_COUNT, IP_APP_OS_COUNT),
)

EXTENDED = FeatureSet(
    "extended",
    plain=(*CODE_COLUMNS, "hour", "day"),
    features=(
        Count("ip_tcount", ("ip", "day", "hour")),
        IP_APP_COUNT,
        IP_APP_OS_COUNT,
        DistinctCount("x0", ("ip",), "channel"),
        RunningCount("x1", ("ip", "device", "os")),
        DistinctCount("x2", ("ip", "day"), "hour"),
        DistinctCount("x3", ("ip",), "app"),
        DistinctCount("x4", ("ip", "app"), "os"),
        DistinctCount("x5", ("ip",), "device"),
        DistinctCount("x6", ("app",), "channel"),
        RunningCount("x7", ("ip",)),
        DistinctCount("x8", ("ip", "device", "os"), "app"),
        # Despite its established name, this feature is a variance.
        Variance("ip_tchan_count", ("ip", "channel", "day"), "hour"),
        IP_APP_OS_VAR,
        Variance("ip_app_channel_var_day", ("ip", "app", "channel"), "day"),
        Mean("ip_app_channel_mean_hour", ("ip", "app", "channel"), "hour"),
        NEXT_CLICK,
    ),
    shifts={"nextclick_shift": "nextclick"},
)

GAPS = FeatureSet(
    "gaps",
    plain=(*CODE_COLUMNS, "hour"),
    features=(
        NextGap(
            "ip_app_device_os_channel_nextclick",
            ("ip", "app", "channel", "device", "os"),
            wrap_day=True,
        ),
        NextGap("ip_os_device_nextclick", ("ip", "device", "os"), wrap_day=True),
        NextGap(
            "ip_os_device_app_nextclick", ("ip", "device", "os", "app"), wrap_day=True
        ),
        PreviousGap("ip_channel_prevclick", ("ip", "channel"), wrap_day=True),
        PreviousGap("ip_os_prevclick", ("ip", "os"), wrap_day=True),
        DistinctCount("ip_by_channel_countuniq", ("ip",), "channel"),
        DistinctCount("ip_device_os_by_app_countuniq", ("ip", "device", "os"), "app"),
        DistinctCount("ip_day_by_hour_countuniq", ("ip", "day"), "hour"),
        DistinctCount("ip_by_app_countuniq", ("ip",), "app"),
        DistinctCount("ip_app_by_os_countuniq", ("ip", "app"), "os"),
        DistinctCount("ip_by_device_countuniq", ("ip",), "device"),
        DistinctCount("app_by_channel_countuniq", ("app",), "channel"),
        RunningCount("ip_by_os_cumcount", ("ip",)),
        RunningCount("ip_device_os_by_app_cumcount", ("ip", "device", "os")),
        Count("ip_day_hourcount", ("ip", "day", "hour")),
        Count("ip_appcount", ("ip", "app")),
        Count("ip_app_oscount", ("ip", "app", "os")),
        Variance("ip_app_os_by_hour_var", ("ip", "app", "os"), "hour"),
        Mean("ip_app_channel_by_hour_mean", ("ip", "app", "channel"), "hour"),
    ),
)

FEATURE_SETS = {
    feature_set.name: feature_set for feature_set in (BASIC, EXTENDED, GAPS)
}
