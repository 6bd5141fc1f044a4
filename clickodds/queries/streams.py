"""Queries that replay a stored table through a streaming job, restarting it between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.learners.linear import CategoryLogistic
from clickodds.plans.scoring import STANDARD_COUNTS, Scorer
from clickodds.queries.shared_sql import AVERAGES, TRAIN_LOG
from clickodds.schema import LABELLED_CLICK_SCHEMA, LABELLED_LOG_SCHEMA
from clickodds.sources.scratch import scratch_folder
from clickodds.sources.tables import read_table
from clickodds.streaming.aggregates import (
    FoldAverages,
    HourlyIpCounts,
    IpDistinctCounts,
)
from clickodds.streaming.base import StreamJob
from clickodds.streaming.click_log import DatedClickLog
from clickodds.streaming.replay import replay
from clickodds.streaming.scoring import ClickScores
from clickodds.streaming.sequences import ClickHistory, NextClicks

DATED_LOG_SQL = """
SELECT row_id, if(device IS NULL OR os IS NULL, 'quarantine', 'log') AS destination,
    click_time::DATE AS click_date, * EXCLUDE (row_id)
FROM train_clicks
"""


def stream_append_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clicks into the date-partitioned log or quarantine, then read them all back."""
    stored_df = _replay_clicks(DatedClickLog, spark, data_dir)
    return stored_df.select(
        "row_id", "destination", "click_date", *LABELLED_CLICK_SCHEMA
    )


HOURLY_COUNTS_SQL = """
SELECT ip, date_trunc('hour', click_time) AS hour_start, count(*) AS qty
FROM train_clicks
GROUP BY ALL
"""


def stream_hourly_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per IP and hour, including late-arriving clicks."""
    return _replay_clicks(HourlyIpCounts, spark, data_dir)


CLICK_HISTORY_SQL = f"""
WITH {TRAIN_LOG}
SELECT row_id,
    row_number() OVER (PARTITION BY ip ORDER BY row_id) - 1 AS ip_earlier,
    row_number() OVER (PARTITION BY ip, device, os ORDER BY row_id) - 1 AS handset_earlier,
    ((seconds - lag(seconds) OVER (PARTITION BY ip, channel ORDER BY row_id)) % 86400 + 86400)
        % 86400 AS ip_channel_prevclick,
    ((seconds - lag(seconds) OVER (PARTITION BY ip, os ORDER BY row_id)) % 86400 + 86400)
        % 86400 AS ip_os_prevclick
FROM train
WHERE device IS NOT NULL AND os IS NOT NULL
"""


def stream_click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts and previous-click gaps as of each click's arrival."""
    return _replay_clicks(ClickHistory, spark, data_dir)


SUCCESSORS_SQL = f"""
WITH {TRAIN_LOG}
SELECT row_id, lead(row_id) OVER handset AS next_row_id,
    lead(seconds) OVER handset - seconds AS nextclick
FROM train
WHERE device IS NOT NULL AND os IS NOT NULL
WINDOW handset AS (PARTITION BY ip, app, device, os ORDER BY row_id)
QUALIFY next_row_id IS NOT NULL
"""


def stream_next_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-click gaps, emitting each in the micro-batch that contains the next click."""
    return _replay_clicks(NextClicks, spark, data_dir)


IP_VARIETY_SQL = """
SELECT ip, count(*) AS click_count, count(DISTINCT channel) AS channels,
    count(DISTINCT app) AS apps, count(DISTINCT device) AS devices
FROM train_clicks
GROUP BY ip
"""


def stream_ip_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click count and exact distinct channel, app and device counts per IP."""
    return _replay_clicks(IpDistinctCounts, spark, data_dir)


RUNNING_AVERAGES_SQL = f"""
WITH {AVERAGES}
SELECT model, id AS click_id, folds, simple_pred AS mean_pred, logit_pred
FROM averages
WHERE role = 'test'
"""


def stream_fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream test scores in fold order and return the averages per model and click."""
    job = FoldAverages(spark, scratch_folder(spark))
    return replay(job, read_table(spark, data_dir, "test_scores"), order_by="fold")


def stream_score_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model and its count features, then score streamed holdout clicks."""
    model_dir = scratch_folder(spark)
    learner = CategoryLogistic(positive_weight=170)
    Scorer.train(
        read_table(spark, data_dir, "train_clicks"), learner, model_dir, STANDARD_COUNTS
    )
    job = ClickScores(spark, scratch_folder(spark), model_dir, LABELLED_LOG_SCHEMA)
    scored_df = replay(
        job, read_table(spark, data_dir, "holdout_clicks"), order_by="row_id"
    )
    return scored_df.select("row_id", F.col("is_attributed").alias("label"), "pred")


def _replay_clicks(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    clicks_df = read_table(spark, data_dir, "train_clicks")
    return replay(job_cls(spark, scratch_folder(spark)), clicks_df, order_by="row_id")
