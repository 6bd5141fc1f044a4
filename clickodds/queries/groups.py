"""Queries that compute group statistics. Clicks with a null device or OS are retained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.operators.feature_sets import (
    IP_APP_COUNT,
    IP_APP_OS_COUNT,
    build_feature_table,
)
from clickodds.operators.features import Count, DistinctCount, Mean, Skewness, Variance
from clickodds.operators.profiling import estimate_distinct
from clickodds.plans.group_statistics import RunningGroupStats, StoredGroupStats
from clickodds.queries.shared_sql import POOLED_LOGS, TRAIN_LOG
from clickodds.sources.scratch import scratch_folder
from clickodds.sources.tables import read_click_logs, read_table

GROUP_COUNTS_SQL = f"""
WITH {TRAIN_LOG}
SELECT row_id,
    count(*) OVER (PARTITION BY ip, day, hour) AS ip_day_hour_size,
    count(*) OVER (PARTITION BY ip, app) AS ip_app_size,
    count(os) OVER (PARTITION BY ip, app) AS ip_app_known_os,
    if(os IS NULL, NULL, count(*) OVER (PARTITION BY ip, app, os)) AS ip_app_os_size
FROM train
"""


def group_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click count features by (ip, day, hour), (ip, app) and (ip, app, os)."""
    return build_feature_table(
        read_table(spark, data_dir, "train_clicks"),
        Count("ip_day_hour_size", ("ip", "day", "hour")),
        Count("ip_app_size", ("ip", "app")),
        Count("ip_app_known_os", ("ip", "app"), "os"),
        Count("ip_app_os_size", ("ip", "app", "os")),
    )


DISTINCT_COUNTS_SQL = f"""
WITH {TRAIN_LOG}
SELECT row_id,
    count(DISTINCT channel) OVER (PARTITION BY ip) AS ip_channels,
    count(DISTINCT app) OVER (PARTITION BY ip) AS ip_apps,
    count(DISTINCT device) OVER (PARTITION BY ip) AS ip_devices,
    count(DISTINCT hour) OVER (PARTITION BY ip, day) AS ip_day_hours,
    count(DISTINCT os) OVER (PARTITION BY ip, app) AS ip_app_systems,
    count(DISTINCT channel) OVER (PARTITION BY app) AS app_channels,
    if(device IS NULL OR os IS NULL, NULL, count(DISTINCT app) OVER (PARTITION BY ip, device, os))
        AS handset_apps
FROM train
"""


def group_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for each click's IP, handset (ip, device, os) and app."""
    return build_feature_table(
        read_table(spark, data_dir, "train_clicks"),
        DistinctCount("ip_channels", ("ip",), "channel"),
        DistinctCount("ip_apps", ("ip",), "app"),
        DistinctCount("ip_devices", ("ip",), "device"),
        DistinctCount("ip_day_hours", ("ip", "day"), "hour"),
        DistinctCount("ip_app_systems", ("ip", "app"), "os"),
        DistinctCount("app_channels", ("app",), "channel"),
        DistinctCount("handset_apps", ("ip", "device", "os"), "app"),
    )


TIME_MOMENTS_SQL = f"""
WITH {TRAIN_LOG}
SELECT row_id,
    avg(hour) OVER (PARTITION BY ip, app, channel) AS mean_hour,
    var_samp(day) OVER (PARTITION BY ip, app, channel) AS var_day,
    var_samp(hour) OVER (PARTITION BY ip, day, channel) AS var_hour_by_channel,
    if(os IS NULL, NULL, var_samp(hour) OVER (PARTITION BY ip, app, os)) AS var_hour_by_os
FROM train
"""


def group_time_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hour and the variance of day and hour for each click's groups."""
    return build_feature_table(
        read_table(spark, data_dir, "train_clicks"),
        Mean("mean_hour", ("ip", "app", "channel"), "hour"),
        Variance("var_day", ("ip", "app", "channel"), "day"),
        Variance("var_hour_by_channel", ("ip", "day", "channel"), "hour"),
        Variance("var_hour_by_os", ("ip", "app", "os"), "hour"),
    )


HOUR_SKEW_SQL = f"""
WITH {TRAIN_LOG}, moments AS (
    SELECT row_id, count(*) OVER pair AS n, avg(d * d) OVER pair AS m2,
        avg(d * d * d) OVER pair AS m3
    FROM (SELECT *, hour - avg(hour) OVER (PARTITION BY ip, app) AS d FROM train)
    WINDOW pair AS (PARTITION BY ip, app)
)
SELECT row_id, n AS group_size,
    CASE
        WHEN n < 3 THEN NULL
        WHEN m2 = 0 THEN 0
        ELSE round(m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2), 9) + 0
    END AS hour_skew
FROM moments
"""


def group_hour_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and click-hour skewness of each click's (ip, app) group."""
    return build_feature_table(
        read_table(spark, data_dir, "train_clicks"),
        Count("group_size", ("ip", "app")),
        Skewness("hour_skew", ("ip", "app"), "hour"),
    )


STORED_STATS_SQL = f"""
WITH {TRAIN_LOG}
SELECT click_id, ip_app_count, ip_app_os_count, mean_hour, app_channels
FROM test_clicks
LEFT JOIN (SELECT ip, app, count(*) AS ip_app_count FROM train GROUP BY ALL) USING (ip, app)
LEFT JOIN (SELECT ip, app, os, count(*) AS ip_app_os_count FROM train GROUP BY ALL)
    USING (ip, app, os)
LEFT JOIN (SELECT ip, app, channel, avg(hour) AS mean_hour FROM train GROUP BY ALL)
    USING (ip, app, channel)
LEFT JOIN (SELECT app, count(DISTINCT channel) AS app_channels FROM train GROUP BY ALL) USING (app)
"""


def attach_stored_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save group statistics from the training log and join them to the test clicks."""
    aggregates = (
        IP_APP_COUNT,
        IP_APP_OS_COUNT,
        Mean("mean_hour", ("ip", "app", "channel"), "hour"),
        DistinctCount("app_channels", ("app",), "channel"),
    )
    train_clicks = read_table(spark, data_dir, "train_clicks")
    group_stats = StoredGroupStats.save(train_clicks, aggregates, scratch_folder(spark))
    enriched_clicks = group_stats.attach_to(read_table(spark, data_dir, "test_clicks"))
    return enriched_clicks.select(
        "click_id", *(aggregate.name for aggregate in aggregates)
    )


MERGED_STATS_SQL = f"""
WITH {POOLED_LOGS}
SELECT ip, app, channel, count(*) AS click_count, avg(hour) AS mean_hour, var_samp(day) AS var_day
FROM pooled
GROUP BY ALL
"""


def merge_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the train, holdout and test logs by (ip, app, channel)."""
    keys = ("ip", "app", "channel")
    group_stats = RunningGroupStats(spark, scratch_folder(spark), keys)
    for table_name in ("train_clicks", "holdout_clicks", "test_clicks"):
        group_stats.apply(table_name, read_table(spark, data_dir, table_name))
    return group_stats.read().select(*keys, "click_count", "mean_hour", "var_day")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's click count and approximate distinct counts of channels, IPs and handsets.

    Popular apps get clicks from most IPs, so exact distinct counts would shuffle most of the log.
    """
    clicks = read_click_logs(spark, data_dir).pooled()
    return clicks.groupBy("app").agg(
        F.count(F.lit(1)).alias("click_count"),
        estimate_distinct("channel").alias("channels"),
        estimate_distinct("ip").alias("ips"),
        estimate_distinct("ip", "device", "os").alias("handsets"),
    )
