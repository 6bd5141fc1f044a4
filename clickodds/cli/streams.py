"""Streaming jobs that watch a directory for new Parquet files."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from clickodds.cli.options import Job, add_job
from clickodds.sources.folders import resolve_latest
from clickodds.streaming.aggregates import (
    FoldAverages,
    HourlyIpCounts,
    IpDistinctCounts,
)
from clickodds.streaming.base import StreamJob
from clickodds.streaming.click_log import DatedClickLog
from clickodds.streaming.scoring import ClickScores
from clickodds.streaming.sequences import ClickHistory, NextClicks

STREAM_JOBS = {
    "dated-log": DatedClickLog,
    "hourly-counts": HourlyIpCounts,
    "distinct-counts": IpDistinctCounts,
    "click-history": ClickHistory,
    "next-clicks": NextClicks,
    "fold-averages": FoldAverages,
}


def add_jobs(subparsers) -> None:
    _add_stream_job(subparsers, stream).add_argument("job", choices=STREAM_JOBS)
    parser = _add_stream_job(subparsers, stream_scores)
    parser.add_argument("--scorer", required=True, help="output folder of train-scorer")


def stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a click log, counts, click gaps or fold averages as files arrive."""
    _run_stream_job(STREAM_JOBS[options.job](spark, options.output), options)


def stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Score unlabelled clicks with a saved scorer as they arrive."""
    _run_stream_job(ClickScores(spark, options.output, options.scorer), options)


def _add_stream_job(subparsers, job_fn: Job) -> ArgumentParser:
    parser = add_job(subparsers, job_fn)
    parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up once and stop"
    )
    return parser


def _run_stream_job(job: StreamJob, options: Namespace) -> None:
    stream_df = job.watch(resolve_latest(job.spark, options.inbox))
    if options.every is None:
        job.catch_up(stream_df)
    else:
        job.start(stream_df, processingTime=options.every)
        job.spark.streams.awaitAnyTermination()
