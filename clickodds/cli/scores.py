"""Jobs that validate and ensemble the predictions of trained models."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from clickodds.cli.options import Job, add_job, name_value_type
from clickodds.operators.averaging import AVERAGES, SIMPLE
from clickodds.operators.neighbours import QUICK_RECALL, NeighbourSearch
from clickodds.operators.predictions import check_alignment
from clickodds.plans import blending, fold_averages
from clickodds.plans.average_files import submit_average_files
from clickodds.plans.export import export_predictions
from clickodds.plans.stacking import SECOND_LEVEL, Stacking
from clickodds.session import create_small_df
from clickodds.sources.folders import publish_table
from clickodds.sources.tables import read_predictions, read_submissions

NEIGHBOUR_RECALL = {"neighbours": None, "quick_neighbours": QUICK_RECALL}


def add_jobs(subparsers) -> None:
    _add_labels_argument(_add_prediction_job(subparsers, check))

    parser = _add_prediction_job(subparsers, average)
    parser.add_argument("--kind", choices=AVERAGES, default=SIMPLE)
    _add_labels_argument(parser)

    parser = _add_prediction_job(subparsers, submit_model)
    parser.add_argument("model")
    parser.add_argument("--folds", type=int, default=9)
    parser.add_argument("--kind", choices=AVERAGES, default=SIMPLE)

    parser = _add_prediction_job(subparsers, weigh_folds)
    parser.add_argument("model")
    parser.add_argument("--folds", type=int, default=9)

    parser = _add_prediction_job(subparsers, search_blend)
    parser.add_argument(
        "members", nargs="+", type=name_value_type(str), metavar="MODEL=simple|logit"
    )
    parser.add_argument("--step", type=float, default=0.04)
    _add_labels_argument(parser)

    parser = _add_prediction_job(subparsers, stack)
    parser.add_argument("method", choices=[*SECOND_LEVEL, *NEIGHBOUR_RECALL])
    parser.add_argument("--models", nargs="+", required=True)
    parser.add_argument("--folds", type=int, default=9)

    _add_labels_argument(_add_prediction_job(subparsers, export))

    parser = add_job(subparsers, blend_average_files)
    parser.add_argument(
        "choices", nargs="+", type=name_value_type(str), metavar="MODEL=FOLDER"
    )
    parser.add_argument(
        "--source", required=True, help="folder with a folder of files per run"
    )
    parser.add_argument("--step", type=float, default=0.04)

    parser = add_job(subparsers, blend)
    parser.add_argument(
        "weights", nargs="+", type=name_value_type(float), metavar="SUBMISSION=WEIGHT"
    )
    parser.add_argument(
        "--log-odds", action="store_true", help="blend log-odds, not chances"
    )

    parser = add_job(subparsers, merge)
    parser.add_argument(
        "first", help="the submission that prevails where the two disagree"
    )
    parser.add_argument("second")


def check(spark: SparkSession, options: Namespace) -> None:
    """Report prediction files with duplicate, missing or mislabelled clicks."""
    predictions_df = _load_predictions(spark, options)
    publish_table(check_alignment(predictions_df, options.labels), options.output)


def average(spark: SparkSession, options: Namespace) -> None:
    """Average each model's fold predictions and evaluate the averages on the holdout set."""
    predictions_df = _load_predictions(spark, options)
    fold_averages.publish_averages(
        predictions_df, options.kind, options.output, options.labels
    )


def submit_model(spark: SparkSession, options: Namespace) -> None:
    """Write the average of one model's fold predictions as a submission."""
    predictions_df = _load_predictions(spark, options)
    folds = _fold_range(options)
    fold_averages.submit_model(
        predictions_df, options.model, options.output, folds, options.kind
    )


def weigh_folds(spark: SparkSession, options: Namespace) -> None:
    """Write a submission from one model's folds, weighted for the best holdout ranking."""
    predictions_df = _load_predictions(spark, options)
    folds = _fold_range(options)
    fold_averages.submit_weighted_folds(
        predictions_df, options.model, options.output, folds
    )


def search_blend(spark: SparkSession, options: Namespace) -> None:
    """Write a submission from the blend of fold-averaged models with the best holdout AUC."""
    predictions_df = _load_predictions(spark, options)
    models = dict(options.members)
    blending.submit_best_blend(
        predictions_df, models, options.output, options.step, options.labels
    )


def stack(spark: SparkSession, options: Namespace) -> None:
    """Write a submission from a second-level model fitted on the fold predictions."""
    predictions_df = _load_predictions(spark, options)
    stacking = Stacking(
        predictions_df, options.models, options.output, _fold_range(options)
    )
    if options.method in SECOND_LEVEL:
        stacking.by_learner(SECOND_LEVEL[options.method])
    else:
        stacking.by_neighbours(NeighbourSearch(recall=NEIGHBOUR_RECALL[options.method]))


def export(spark: SparkSession, options: Namespace) -> None:
    """Export each fold's predictions and both averages as row-aligned CSV files."""
    export_predictions(
        _load_predictions(spark, options), options.output, options.labels
    )


def blend_average_files(spark: SparkSession, options: Namespace) -> None:
    """Write a submission per run from the best blend of each model's selected average file."""
    choices_df = create_small_df(spark, options.choices, "model string, folder string")
    submit_average_files(
        spark, options.source, choices_df, options.output, options.step
    )


def blend(spark: SparkSession, options: Namespace) -> None:
    """Blend existing CSV submissions with fixed weights."""
    weights = dict(options.weights)
    submissions_df = read_submissions(spark, list(weights))
    blending.blend_submissions(
        submissions_df, weights, options.output, options.log_odds
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge two CSV submissions, taking the more confident score where they agree."""
    submissions_df = read_submissions(spark, [options.first, options.second])
    blending.merge_submissions(
        submissions_df, options.first, options.second, options.output
    )


def _add_prediction_job(subparsers, job_fn: Job) -> ArgumentParser:
    parser = add_job(subparsers, job_fn)
    parser.add_argument(
        "--predictions", required=True, help="a prediction store or table"
    )
    parser.add_argument(
        "--from-run", help="the top folder to use, of ingested files with several"
    )
    return parser


def _load_predictions(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_predictions(spark, options.predictions, options.from_run)


def _add_labels_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--labels",
        type=name_value_type(int),
        metavar="MODEL=FOLD",
        help="the file whose labels count",
    )


def _fold_range(options: Namespace) -> range:
    return range(1, options.folds + 1)
