"""Jobs that load, split and featurize click logs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from clickodds.cli.options import add_job, add_log_arguments, name_value_type
from clickodds.operators.feature_sets import FEATURE_SETS
from clickodds.plans import featurizing, ingestion
from clickodds.plans.group_statistics import RunningGroupStats
from clickodds.plans.splitting import split_log
from clickodds.session import DEFAULT_SEED
from clickodds.sources.click_files import audit_click_files
from clickodds.sources.folders import publish_table
from clickodds.sources.lines import read_lines
from clickodds.sources.tables import read_log, read_logs

INGEST_FUNCTIONS = {
    "labelled": ingestion.ingest_labelled,
    "unlabelled": ingestion.ingest_unlabelled,
    "predictions": ingestion.ingest_fold_predictions,
    "submissions": ingestion.ingest_submissions,
}


def add_jobs(subparsers) -> None:
    parser = add_job(subparsers, ingest)
    parser.add_argument("kind", choices=INGEST_FUNCTIONS)
    parser.add_argument("--source", required=True, help="folder of raw CSV files")

    parser = add_job(subparsers, audit)
    parser.add_argument("--source", required=True, help="folder of raw CSV files")

    parser = add_job(subparsers, split)
    add_log_arguments(parser, "log")
    parser.add_argument(
        "--holdout-rows", type=int, help="default: an eighth, 25 million at most"
    )
    parser.add_argument("--chunks", type=int, default=1)
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)

    parser = add_job(subparsers, featurize)
    parser.add_argument("feature_set", choices=FEATURE_SETS)
    add_log_arguments(parser, "train", "holdout", "test")

    parser = add_job(subparsers, featurize_by_specs)
    add_log_arguments(parser, "log")
    parser.add_argument("--specs", required=True, help="Parquet table of feature specs")

    parser = add_job(subparsers, update_stats)
    parser.add_argument(
        "deliveries", nargs="+", type=name_value_type(str), metavar="NAME=LOG"
    )
    parser.add_argument("--keys", nargs="+", default=["ip", "app", "channel"])


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load raw CSV files into a typed table and quarantine invalid lines."""
    INGEST_FUNCTIONS[options.kind](spark, options.source, options.output)


def audit(spark: SparkSession, options: Namespace) -> None:
    """Report valid line counts and rejection reasons for each raw click file."""
    publish_table(audit_click_files(read_lines(spark, options.source)), options.output)


def split(spark: SparkSession, options: Namespace) -> None:
    """Randomly split a labelled log into training chunks and a holdout set."""
    log_df = read_log(spark, options.log)
    split_log(
        log_df, options.output, options.holdout_rows, options.chunks, options.seed
    )


def featurize(spark: SparkSession, options: Namespace) -> None:
    """Write a standard feature set for the training, holdout and test clicks."""
    logs = read_logs(spark, options.train, options.holdout, options.test)
    featurizing.export_features(logs, FEATURE_SETS[options.feature_set], options.output)


def featurize_by_specs(spark: SparkSession, options: Namespace) -> None:
    """Write the group features defined in a table of feature specs."""
    log_df = read_log(spark, options.log)
    specs_df = spark.read.parquet(options.specs)
    features_df = featurizing.featurize_by_specs(log_df, specs_df, options.output)
    publish_table(features_df, f"{options.output}/features")


def update_stats(spark: SparkSession, options: Namespace) -> None:
    """Merge named logs into the stored group statistics, skipping names already applied."""
    group_stats = RunningGroupStats(spark, options.output, options.keys)
    for name, path in options.deliveries:
        group_stats.apply(name, read_log(spark, path))
