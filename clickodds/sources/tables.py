"""Readers for typed input tables, by path or by name within a directory of Parquet tables."""

from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.operators.ordering import TableOrder
from clickodds.operators.predictions import holdout_predictions, unlabelled_predictions
from clickodds.operators.roles import ClickLogs
from clickodds.schema import (
    LABELLED_CLICK_SCHEMA,
    LABELLED_LOG_SCHEMA,
    PREDICTION_SCHEMA,
    SUBMISSION_SCHEMA,
    UNLABELLED_LOG_SCHEMA,
    conform_to_schema,
)
from clickodds.sources.csv_tables import read_csv, read_numbered_csv
from clickodds.sources.folders import resolve_latest
from clickodds.sources.paths import SharedPath
from clickodds.sources.prediction_store import PredictionStore
from clickodds.sources.score_files import run_folder
from clickodds.sources.scratch import materialize


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a click log as CSV with a header if the path is or contains a ``.csv``, else as Parquet.

    Labelled logs without ids (keyless CSV or lines accepted by ingestion) get a ``row_id`` from
    each click's position in the source files.
    """
    path = resolve_latest(spark, path)
    file_names = SharedPath(spark, path).child_names()
    if any(".csv" in PurePosixPath(name.lower()).suffixes for name in file_names):
        return _read_csv_log(spark, path)
    log_df = spark.read.parquet(path)
    if "line_no" in log_df.columns and not {"row_id", "click_id"} & set(log_df.columns):
        return materialize(
            TableOrder(log_df, ["file_path", "line_no"]).numbered("row_id")
        )
    return log_df


def read_logs(
    spark: SparkSession, train_path: str, holdout_path: str, test_path: str
) -> ClickLogs:
    """Read the train, holdout and test logs for a training job."""
    return ClickLogs(
        *(read_log(spark, path) for path in (train_path, holdout_path, test_path))
    )


def read_predictions(
    spark: SparkSession, path: str, run: str | None = None
) -> DataFrame:
    """Read long-format predictions from a prediction store or one run's ingested fold files.

    Fold files have no holdout key, so a holdout click's row position is used as its id. Each run
    (top-level directory) scores different clicks, so ``run`` is required if there are several.
    """
    path = resolve_latest(spark, path)
    store = PredictionStore(spark, path)
    if next(store.folder.newest_first(), None):
        return store.read()
    df = spark.read.parquet(path)
    if "row_position" in df.columns:
        df = df if run is None else df.filter(run_folder() == run)
        first_run, last_run = df.agg(F.min(run_folder()), F.max(run_folder())).first()
        if first_run != last_run:
            raise ValueError(
                f"{path} holds several runs, from {first_run} to {last_run}; name one"
            )
        if first_run is None and run is not None:
            raise ValueError(f"{path} holds no run {run}")
        df = df.withColumn("id", F.coalesce("click_id", "row_position"))
    return conform_to_schema(df, PREDICTION_SCHEMA, path)


def read_submissions(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union CSV submissions, adding each one's path as the ``submission`` column."""
    dfs = (
        read_csv(spark, resolve_latest(spark, path), SUBMISSION_SCHEMA).select(
            "*", F.lit(path).alias("submission")
        )
        for path in paths
    )
    return reduce(DataFrame.unionByName, dfs)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_click_logs(spark: SparkSession, data_dir: str) -> ClickLogs:
    return ClickLogs(
        train=read_table(spark, data_dir, "train_clicks"),
        holdout=read_table(spark, data_dir, "holdout_clicks"),
        test=read_table(spark, data_dir, "test_clicks"),
    )


def read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_predictions(read_table(spark, data_dir, "holdout_scores"))


def read_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlabelled_predictions(read_table(spark, data_dir, "test_scores"))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read holdout and test scores as a single long-format prediction table."""
    return read_holdout_scores(spark, data_dir).unionByName(
        read_test_scores(spark, data_dir)
    )


def _read_csv_log(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.csv(path, header=True).columns
    if "is_attributed" not in columns:
        return read_csv(spark, path, UNLABELLED_LOG_SCHEMA)
    if "row_id" in columns:
        return read_csv(spark, path, LABELLED_LOG_SCHEMA)
    return read_numbered_csv(spark, path, LABELLED_CLICK_SCHEMA, "row_id")
