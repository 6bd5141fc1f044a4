"""Queries that compute a complete feature set for each click."""

from pyspark.sql import DataFrame, SparkSession

from clickodds.operators.feature_sets import BASIC, EXTENDED, GAPS
from clickodds.plans.featurizing import featurize, featurize_by_specs
from clickodds.queries.shared_sql import COUNTED_CLICKS, TRAIN_LOG
from clickodds.sources.scratch import scratch_folder
from clickodds.sources.tables import read_click_logs, read_table

BASIC_FEATURES_SQL = f"""
WITH {COUNTED_CLICKS}
SELECT role, id, label, app, device, os, channel, hour, day, wday,
    qty, ip_app_count, ip_app_os_count
FROM counted
"""


def features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar columns and click counts by (ip, day, hour), (ip, app) and (ip, app, os)."""
    return featurize(read_click_logs(spark, data_dir), BASIC, scratch_folder(spark))


EXTENDED_FEATURES_SQL = f"""
WITH {COUNTED_CLICKS}, featured AS (
    SELECT role, role_rank, id, label, app, device, os, channel, hour, day,
        qty AS ip_tcount, ip_app_count, ip_app_os_count,
        count(DISTINCT channel) OVER (PARTITION BY ip) AS x0,
        row_number() OVER (PARTITION BY ip, device, os ORDER BY role_rank, id) - 1 AS x1,
        count(DISTINCT hour) OVER (PARTITION BY ip, day) AS x2,
        count(DISTINCT app) OVER (PARTITION BY ip) AS x3,
        count(DISTINCT os) OVER (PARTITION BY ip, app) AS x4,
        count(DISTINCT device) OVER (PARTITION BY ip) AS x5,
        count(DISTINCT channel) OVER (PARTITION BY app) AS x6,
        row_number() OVER (PARTITION BY ip ORDER BY role_rank, id) - 1 AS x7,
        count(DISTINCT app) OVER (PARTITION BY ip, device, os) AS x8,
        var_samp(hour) OVER (PARTITION BY ip, day, channel) AS ip_tchan_count,
        var_samp(hour) OVER (PARTITION BY ip, app, os) AS ip_app_os_var,
        var_samp(day) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_var_day,
        avg(hour) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_mean_hour,
        lead(seconds, 1, 3000000000)
            OVER (PARTITION BY ip, app, device, os ORDER BY role_rank, id) - seconds AS nextclick
    FROM counted
)
SELECT * EXCLUDE (role_rank), lag(nextclick) OVER (ORDER BY role_rank, id) AS nextclick_shift
FROM featured
"""


def features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24 features per click, covering its IP's click volume, diversity and regularity."""
    return featurize(read_click_logs(spark, data_dir), EXTENDED, scratch_folder(spark))


_TO_NEXT = """((lead(seconds) OVER (PARTITION BY {} ORDER BY role_rank, id) - seconds)
        % 86400 + 86400) % 86400"""
_SINCE_PREVIOUS = """((seconds - lag(seconds) OVER (PARTITION BY {} ORDER BY role_rank, id))
        % 86400 + 86400) % 86400"""

GAP_FEATURES_SQL = f"""
WITH {COUNTED_CLICKS}
SELECT role, id, label, app, device, os, channel, hour,
    {_TO_NEXT.format("ip, app, device, os, channel")} AS ip_app_device_os_channel_nextclick,
    {_TO_NEXT.format("ip, os, device")} AS ip_os_device_nextclick,
    {_TO_NEXT.format("ip, os, device, app")} AS ip_os_device_app_nextclick,
    {_SINCE_PREVIOUS.format("ip, channel")} AS ip_channel_prevclick,
    {_SINCE_PREVIOUS.format("ip, os")} AS ip_os_prevclick,
    count(DISTINCT channel) OVER (PARTITION BY ip) AS ip_by_channel_countuniq,
    count(DISTINCT app) OVER (PARTITION BY ip, device, os) AS ip_device_os_by_app_countuniq,
    count(DISTINCT hour) OVER (PARTITION BY ip, day) AS ip_day_by_hour_countuniq,
    count(DISTINCT app) OVER (PARTITION BY ip) AS ip_by_app_countuniq,
    count(DISTINCT os) OVER (PARTITION BY ip, app) AS ip_app_by_os_countuniq,
    count(DISTINCT device) OVER (PARTITION BY ip) AS ip_by_device_countuniq,
    count(DISTINCT channel) OVER (PARTITION BY app) AS app_by_channel_countuniq,
    row_number() OVER (PARTITION BY ip ORDER BY role_rank, id) - 1 AS ip_by_os_cumcount,
    row_number() OVER (PARTITION BY ip, device, os ORDER BY role_rank, id) - 1
        AS ip_device_os_by_app_cumcount,
    qty AS ip_day_hourcount, ip_app_count AS ip_appcount, ip_app_os_count AS ip_app_oscount,
    var_samp(hour) OVER (PARTITION BY ip, app, os) AS ip_app_os_by_hour_var,
    avg(hour) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_by_hour_mean
FROM counted
"""


def features_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24 features per click, focusing on time gaps between related clicks."""
    return featurize(read_click_logs(spark, data_dir), GAPS, scratch_folder(spark))


TIMED_GAP_FEATURES_SQL = GAP_FEATURES_SQL.replace("ORDER BY", "ORDER BY click_time,")


def features_gaps_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap features in event-time order, so they are correct for a shuffled holdout set."""
    return featurize(
        read_click_logs(spark, data_dir), GAPS.by_time(), scratch_folder(spark)
    )


SPEC_FEATURES_SQL = f"""
WITH {TRAIN_LOG}, specs AS (
    SELECT *, ['ip', 'app', 'device', 'os', 'channel', 'hour', 'day'] AS names
    FROM feature_specs
    WHERE len(group_cols) > 0 AND list_count(group_cols) = len(group_cols)
        AND list_has_all(names, group_cols) AND list_contains(names, value_col)
        AND agg_code BETWEEN 0 AND 5
), entries AS (
    SELECT row_id, feature_name, agg_code, fields[list_position(names, value_col)] AS x,
        [fields[list_position(names, name)] FOR name IN group_cols] AS group_key
    FROM (SELECT row_id, [ip, app, device, os, channel, hour, day] AS fields FROM train), specs
), groups AS (
    SELECT feature_name, group_key, [
        count(x), avg(x), var_samp(x),
        CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE round(skewness(x), 9) END,
        count(DISTINCT x)
    ] AS statistics
    FROM entries
    WHERE list_count(group_key) = len(group_key)
    GROUP BY ALL
)
SELECT row_id, feature_name,
    CASE
        WHEN statistics IS NULL THEN NULL
        WHEN agg_code < 5 THEN statistics[agg_code + 1]
        ELSE row_number() OVER (PARTITION BY feature_name, group_key ORDER BY row_id) - 1
    END AS feature_value
FROM entries LEFT JOIN groups USING (feature_name, group_key)
"""


def features_from_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every valid spec in the ``feature_specs`` table for each training click."""
    train_clicks = read_table(spark, data_dir, "train_clicks")
    specs = read_table(spark, data_dir, "feature_specs")
    return featurize_by_specs(train_clicks, specs, scratch_folder(spark))
