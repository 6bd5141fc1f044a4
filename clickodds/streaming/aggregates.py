"""Streaming counts and averages that handle out-of-order data."""

from pyspark.sql import functions as F

from clickodds.functions.probability import is_usable
from clickodds.functions.times import truncate_to_hour
from clickodds.operators.averaging import logit_average, simple_average, usable_folds
from clickodds.streaming.base import AggregateJob


class HourlyIpCounts(AggregateJob):
    """Counts clicks per IP and clock hour."""

    keys = ("ip", "hour_start")

    def _aggregate(self, stream):
        hour_start = truncate_to_hour(F.col("click_time")).alias("hour_start")
        return stream.groupBy("ip", hour_start).agg(F.count(F.lit(1)).alias("qty"))


class IpDistinctCounts(AggregateJob):
    """Computes each IP's click count and exact distinct counts of channels, apps and devices.

    The state holds the distinct codes per IP. Codes are 16-bit, so the state per IP is bounded.
    """

    keys = ("ip",)

    def _aggregate(self, stream):
        return stream.groupBy("ip").agg(
            F.count(F.lit(1)).alias("click_count"),
            *(
                F.size(F.collect_set(column)).cast("bigint").alias(f"{column}s")
                for column in ("channel", "app", "device")
            ),
        )


class FoldAverages(AggregateJob):
    """Computes simple and logit averages per model and test click over the folds received so far.

    The state holds one score per fold, so duplicate rows in any batch do not affect the result.
    """

    input_types = {
        "click_id": "bigint",
        "model": "string",
        "fold": "int",
        "pred": "double",
    }
    keys = ("model", "click_id")

    def _aggregate(self, stream):
        folds = F.col("folds")
        return (
            stream.filter(is_usable(F.col("pred")))
            .groupBy(*self.keys)
            .agg(usable_folds().alias("folds"))
            .select(
                *self.keys,
                F.size(folds).alias("folds"),
                simple_average(folds).alias("mean_pred"),
                logit_average(folds).alias("logit_pred"),
            )
        )
