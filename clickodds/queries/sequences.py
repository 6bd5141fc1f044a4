"""Queries for time and sequence features: calendar fields, running counts and click gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.functions.numbers import hash_bucket, concat_key
from clickodds.functions.times import time_parts
from clickodds.operators.feature_sets import (
    EXTENDED,
    NEXT_CLICK,
    NO_NEXT_CLICK,
    FeatureSet,
    build_feature_table,
)
from clickodds.operators.features import NextGap, PreviousGap, RunningCount
from clickodds.operators.group_features import add_features
from clickodds.operators.roles import TIME_ORDER, filter_valid_clicks
from clickodds.queries.shared_sql import POOLED_LOGS, TRAIN_LOG
from clickodds.sources.tables import read_click_logs, read_table

TIME_PARTS_SQL = f"""
WITH {TRAIN_LOG}
SELECT row_id, hour, day, month, year, wday, seconds AS epoch_seconds FROM train
"""


def click_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar fields and epoch seconds for each training click.

    The result does not depend on the session time zone.
    """
    time_cols = time_parts()
    return (
        read_table(spark, data_dir, "train_clicks")
        .withColumns(time_cols)
        .select("row_id", *time_cols)
    )


RUNNING_COUNTS_SQL = """
SELECT row_id,
    row_number() OVER (PARTITION BY ip ORDER BY row_id) - 1 AS ip_earlier,
    if(device IS NULL OR os IS NULL, NULL,
        row_number() OVER (PARTITION BY ip, device, os ORDER BY row_id) - 1) AS handset_earlier,
    row_number() OVER (PARTITION BY ip ORDER BY click_time, row_id) - 1 AS ip_earlier_by_time
FROM train_clicks
"""


def running_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior clicks per IP and per handset in log order, and per IP in event-time order."""
    return build_feature_table(
        read_table(spark, data_dir, "train_clicks"),
        RunningCount("ip_earlier", ("ip",)),
        RunningCount("handset_earlier", ("ip", "device", "os")),
        RunningCount("ip_earlier_by_time", ("ip",), first_by=("click_time",)),
    )


TRUE_GAPS_SQL = f"""
WITH {POOLED_LOGS}, ranked AS (
    SELECT *, row_number() OVER (ORDER BY click_time, role_rank, id) AS turn FROM known
)
SELECT role, id,
    lead(seconds) OVER (PARTITION BY ip, device, os ORDER BY turn) - seconds AS next_handset,
    lead(seconds) OVER (PARTITION BY ip, device, os, app ORDER BY turn) - seconds
        AS next_handset_app,
    lead(seconds) OVER (PARTITION BY ip, device, os, app, channel ORDER BY turn) - seconds
        AS next_handset_app_channel,
    seconds - lag(seconds) OVER (PARTITION BY ip, channel ORDER BY turn) AS prev_ip_channel,
    seconds - lag(seconds) OVER (PARTITION BY ip, os ORDER BY turn) AS prev_ip_os
FROM ranked
"""


def click_gaps_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between consecutive clicks per group in event-time order.

    Log order would give incorrect gaps for late-arriving clicks.
    """
    gaps = (
        NextGap("next_handset", ("ip", "device", "os")),
        NextGap("next_handset_app", ("ip", "device", "os", "app")),
        NextGap("next_handset_app_channel", ("ip", "device", "os", "app", "channel")),
        PreviousGap("prev_ip_channel", ("ip", "channel")),
        PreviousGap("prev_ip_os", ("ip", "os")),
    )
    clicks_df = filter_valid_clicks(
        read_click_logs(spark, data_dir).pooled()
    ).withColumns(time_parts())
    features_df = add_features(clicks_df, gaps, TIME_ORDER)
    return features_df.select("role", "id", *(gap.name for gap in gaps))


NEXT_CLICK_SQL = f"""
WITH {TRAIN_LOG}
SELECT *, lag(nextclick) OVER (ORDER BY row_id) AS nextclick_shift
FROM (
    SELECT row_id,
        lead(seconds, 1, 3000000000) OVER (PARTITION BY ip, app, device, os ORDER BY row_id)
            - seconds AS nextclick
    FROM train
    WHERE device IS NOT NULL AND os IS NOT NULL
)
"""


def next_click_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed seconds to the group's next click in log order, plus its one-row lag."""
    feature_set = FeatureSet(
        "next_click", (), (NEXT_CLICK,), EXTENDED.shifts, order_by=("row_id",)
    )
    clicks_df = filter_valid_clicks(read_table(spark, data_dir, "train_clicks"))
    return feature_set.add_to(clicks_df).select("row_id", *feature_set.predictors)


def next_click_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds to the next click per hash bucket. Hashing bounds the key cardinality."""
    clicks_df = (
        filter_valid_clicks(read_table(spark, data_dir, "train_clicks"))
        .withColumns(
            {**time_parts(), "key_text": concat_key("ip", "app", "device", "os")}
        )
        .withColumn("bucket", hash_bucket(F.col("key_text")))
    )
    gap = NextGap("nextclick", ("bucket",), horizon=NO_NEXT_CLICK)
    features_df = add_features(clicks_df, [gap], ["row_id"], anchor="bucket")
    return features_df.select("row_id", "key_text", "bucket", "nextclick")
