"""Lookback features for micro-batches that arrive in row_id order.

A per-group stateful operator would send all new clicks for a hot key through one task. Instead,
each batch uses the skew-safe batch operators, and a state table with one small row per group
summarizes the earlier batches. This state never expires.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.functions.times import epoch_seconds, within_day
from clickodds.operators.features import (
    Max,
    LookbackFeature,
    PreviousValue,
    RunningCount,
)
from clickodds.operators.group_features import add_features, group_by_keys
from clickodds.operators.roles import filter_valid_clicks
from clickodds.operators.skew import BYTES_PER_FIELD
from clickodds.session import BROADCAST_BYTES, run_concurrently
from clickodds.sources.batch_tables import AppendTable, KeyedTable
from clickodds.sources.scratch import materialize
from clickodds.streaming.base import AppendJob


class GroupState:
    """Accumulated state for features that share grouping keys, stored as one row per group."""

    def __init__(self, table: KeyedTable, features: Sequence[LookbackFeature]):
        self.table = table
        self.features = features

    def advance(self, clicks: DataFrame, batch: int) -> DataFrame:
        """Merge a batch into the state and return the prior state of its previously seen groups.

        The table also stores the prior values, so retrying a batch is idempotent.
        """
        table, features = self.table, self.features
        if not table.has(batch):
            agg_exprs = (
                feature.summary(F.col("row_id")).alias(feature.name)
                for feature in features
            )
            batch_state = clicks.groupBy(*table.keys).agg(*agg_exprs)
            if table.is_empty():
                prior_state = batch_state.filter(F.lit(False))
            elif _has_few_groups(clicks, table.keys):
                batch_state = materialize(batch_state)
                prior_state = table.read(only=batch_state)
            else:
                # Pre-filtering on this many keys would add a shuffle of both sides, whereas the
                # join can reuse their existing partitioning by key.
                prior_state = table.read()
            prior_exprs = (
                F.col(feature.name).alias(_prior_state_column(feature))
                for feature in features
            )
            joined_df = batch_state.join(
                prior_state.select(*table.keys, *prior_exprs), table.keys, "left"
            )
            table.upsert(
                joined_df.withColumns(_merge_with_prior_state(features)), batch
            )
        prior_cols = list(map(_prior_state_column, features))
        return (
            table.last_written()
            .select(*table.keys, *prior_cols)
            .dropna("all", subset=prior_cols)
        )


class LookBackJob(AppendJob):
    """Computes ``features`` incrementally, as if all batches so far were a single log.

    A click with a row_id at or below the high-water mark of earlier batches would invalidate
    features already emitted. It is written to the ``late`` table and otherwise ignored.
    """

    features: tuple[LookbackFeature, ...]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.late = AppendTable(spark, f"{output}/late")
        self._histories = {
            keys: GroupState(
                KeyedTable(spark, f"{output}/history/{'_'.join(keys)}", keys), features
            )
            for keys, features in group_by_keys(self.features).items()
        }

    def _append(self, rows, batch, **metadata):
        if self.table.has(batch):
            return
        high_water_mark = self.table.last_note().get("highest_row_id")
        running_max = F.greatest(F.max("row_id"), F.lit(high_water_mark))
        min_row_id, max_row_id = rows.agg(F.min("row_id"), running_max).first()
        if None not in (min_row_id, high_water_mark) and min_row_id <= high_water_mark:
            is_late = F.coalesce(F.col("row_id") <= high_water_mark, F.lit(False))
            self.late.append(rows.filter(is_late), batch)
            rows = rows.filter(~is_late)
        super()._append(rows, batch, highest_row_id=max_row_id, **metadata)

    def _with_features(self, rows: DataFrame, batch: int) -> DataFrame:
        """Add features, unioning in one prior-state row per group so all groups share one shuffle.

        State rows sort after all clicks, so they fall outside every click's lookback window.
        """
        clicks = filter_valid_clicks(rows).withColumn(
            "seconds", epoch_seconds(F.col("click_time"))
        )
        prior_states = run_concurrently(
            rows.sparkSession,
            *(
                partial(state.advance, clicks, batch)
                for state in self._histories.values()
            ),
        )
        combined_df = clicks.withColumn("_is_past", F.lit(False))
        for keys, prior in zip(self._histories, prior_states):
            state_df = prior.withColumns(
                {"_is_past": F.lit(True), "row_id": F.hash(*keys)}
            )
            combined_df = combined_df.unionByName(state_df, allowMissingColumns=True)
        prior_features = [
            Max(f"{feature.name}_past", feature.keys, _prior_state_column(feature))
            for feature in self.features
        ]
        return (
            add_features(
                combined_df, [*self.features, *prior_features], ["_is_past", "row_id"]
            )
            .filter(~F.col("_is_past"))
            .withColumns({prior.value: F.col(prior.name) for prior in prior_features})
            .withColumns(_merge_with_prior_state(self.features))
        )


class ClickHistory(LookBackJob):
    """Computes each click's running counts and seconds since previous clicks, modulo one day."""

    features = (
        RunningCount("ip_earlier", ("ip",)),
        RunningCount("handset_earlier", ("ip", "device", "os")),
        PreviousValue("channel_seconds", ("ip", "channel"), "seconds"),
        PreviousValue("os_seconds", ("ip", "os"), "seconds"),
    )

    def _derive(self, rows, batch):
        seconds = F.col("seconds")
        return self._with_features(rows, batch).select(
            "row_id",
            "ip_earlier",
            "handset_earlier",
            within_day(seconds - F.col("channel_seconds")).alias(
                "ip_channel_prevclick"
            ),
            within_day(seconds - F.col("os_seconds")).alias("ip_os_prevclick"),
        )


class NextClicks(LookBackJob):
    """Emits the signed seconds to the next click per (ip, app, device, os) once it arrives."""

    features = (
        PreviousValue("previous_row_id", ("ip", "app", "device", "os"), "row_id"),
        PreviousValue("previous_seconds", ("ip", "app", "device", "os"), "seconds"),
    )

    def _derive(self, rows, batch):
        next_clicks = self._with_features(rows, batch).filter(
            F.col("previous_row_id").isNotNull()
        )
        return next_clicks.select(
            F.col("previous_row_id").alias("row_id"),
            F.col("row_id").alias("next_row_id"),
            (F.col("seconds") - F.col("previous_seconds")).alias("nextclick"),
        )


def _has_few_groups(clicks: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate whether the distinct keys can be broadcast. Affects the plan, never the result."""
    num_groups = clicks.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
    return num_groups * BYTES_PER_FIELD * (len(keys) + 1) <= BROADCAST_BYTES.get(
        clicks.sparkSession
    )


def _prior_state_column(feature: LookbackFeature) -> str:
    return f"{feature.name}_before"


def _merge_with_prior_state(features: Sequence[LookbackFeature]) -> dict[str, Column]:
    return {
        feature.name: feature.continued(
            F.col(_prior_state_column(feature)), F.col(feature.name)
        )
        for feature in features
    }
