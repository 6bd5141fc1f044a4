"""Build a blended submission for each previous run from its averaged prediction files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickodds.functions.logic import first_matching_name
from clickodds.operators.blend_auc import BlendAuc
from clickodds.operators.metrics import pairwise_disagreement
from clickodds.operators.predictions import score_columns
from clickodds.operators.roles import select_role
from clickodds.operators.skew import join_lookups, join_skewed
from clickodds.operators.weight_search import search_grid
from clickodds.plans.ingestion import Source, ingest_chosen_averages
from clickodds.schema import HOLDOUT, SUBMISSION_SCHEMA, TEST
from clickodds.session import run_concurrently, create_small_df
from clickodds.sources.csv_tables import write_csv
from clickodds.sources.folders import OutputFolder
from clickodds.sources.parquet import write_table
from clickodds.sources.score_files import run_folder
from clickodds.sources.scratch import materialize

CLICK_KEY = ("run", "role", "id")
BEST_BLEND_SCHEMA = (
    "run string, models array<string>, weights array<double>, holdout_auc double"
)
DISAGREEMENT_SCHEMA = "run string, role string, model_a string, model_b string, compared bigint, disagreements bigint"


def submit_average_files(
    spark: SparkSession,
    source: Source,
    choices: DataFrame,
    output_path: str,
    step: float = 0.04,
) -> DataFrame:
    """Blend each run's selected averages using the weights that maximize its holdout AUC.

    A run is a top-level folder of ``source``. Its ensemble members are the models with both holdout
    and test files. Holdout files have no join key, so they are matched by line number.

    Publishes the ``ingested`` files and their reports, unaligned lines as ``quarantine``, each
    run's members, weights and AUC as ``winners``, the members' pairwise ``disagreement``, and one
    CSV per run in ``submissions``.
    Returns the submissions with each run's ``members`` count and ``holdout_auc``.
    """
    with OutputFolder(spark, output_path).publish(step=step) as version:
        lines = ingest_chosen_averages(spark, source, choices, version / "ingested")
        lines = lines.withColumns(
            {"run": run_folder(), "id": F.coalesce("click_id", "line_no")}
        )
        members_df = materialize(_find_ensemble_members(lines))
        lines = join_lookups(lines, {("run", "model"): members_df})
        clicks = write_table(_align_member_scores(lines), version / "clicks", ("run",))
        valid_df = clicks.filter(F.col("fault").isNull())

        # Safe to collect: one row per run, regardless of file size.
        runs = (
            members_df.groupBy("run")
            .agg(F.sort_array(F.collect_list("model")))
            .collect()
        )
        _, *results = run_concurrently(
            spark,
            lambda: write_table(
                _get_rejected_lines(lines, clicks), version / "quarantine"
            ),
            *(
                partial(_search_blend_weights, valid_df, run, models, step)
                for run, models in runs
            ),
        )
        best_blends_df = create_small_df(
            spark, [blend for blend, _ in results], BEST_BLEND_SCHEMA
        )
        disagreement_df = create_small_df(
            spark, [row for _, rows in results for row in rows], DISAGREEMENT_SCHEMA
        )

        weighted_scores = F.zip_with(
            "weights", "scores.pred", lambda weight, pred: weight * pred
        )
        blended_df = join_lookups(
            select_role(valid_df, TEST), {("run",): best_blends_df}
        ).select(
            "run",
            F.col("id").alias("click_id"),
            F.aggregate(weighted_scores, F.lit(0.0), lambda acc, x: acc + x).alias(
                "is_attributed"
            ),
            F.size("weights").alias("members"),
            "holdout_auc",
        )
        submissions = blended_df.select("run", *SUBMISSION_SCHEMA).orderBy(
            "run", "click_id"
        )
        run_concurrently(
            spark,
            partial(write_table, best_blends_df, version / "winners"),
            partial(write_table, disagreement_df, version / "disagreement"),
            partial(write_csv, submissions, version / "submissions", ("run",)),
        )
    return blended_df


def _find_ensemble_members(lines: DataFrame) -> DataFrame:
    """Return each run's models that have both holdout and test files, with the last holdout path."""
    is_holdout = F.col("role") == HOLDOUT
    return (
        lines.groupBy("run", "model")
        .agg(
            F.max(F.when(is_holdout, F.col("file_path"))).alias("holdout_file"),
            F.max(~is_holdout).alias("has_test"),
        )
        .filter("holdout_file IS NOT NULL AND has_test")
        .withColumn("members", F.count("model").over(Window.partitionBy("run")))
    )


def _is_current() -> Column:
    return (F.col("role") == TEST) | (F.col("file_path") == F.col("holdout_file"))


def _align_member_scores(lines: DataFrame) -> DataFrame:
    """Collect each member's first line per click, sorted by model, and flag errors in ``fault``."""
    rejection_reason = first_matching_name(
        {
            "unmatched": F.size("scores") < F.col("members"),
            "labels_disagree": F.array_min("scores.label")
            < F.array_max("scores.label"),
        }
    )
    return (
        lines.filter(F.col("members").isNotNull() & _is_current())
        .groupBy(*CLICK_KEY, "members", "model")
        .agg(F.min(F.struct("model", "line_no", "label", "pred")).alias("score"))
        .groupBy(*CLICK_KEY, "members")
        .agg(F.sort_array(F.collect_list("score")).alias("scores"))
        .select(*CLICK_KEY, "scores", rejection_reason.alias("fault"))
    )


def _get_rejected_lines(lines: DataFrame, clicks: DataFrame) -> DataFrame:
    is_used = F.array_contains("scores", F.struct("model", "line_no", "label", "pred"))
    rejection_reason = first_matching_name(
        {
            "model_lacks_a_role": F.col("members").isNull(),
            "older_file": ~_is_current(),
            "repeated_click": ~is_used,
        }
    )
    return (
        join_skewed(lines, clicks, CLICK_KEY, "left")
        .select(
            "file_path",
            "line_no",
            F.coalesce(rejection_reason, "fault").alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def _search_blend_weights(
    clicks: DataFrame, run: str, models: list[str], step: float
) -> tuple[tuple, list]:
    """Grid-search one run's weights and return its best blend and pairwise disagreement rows."""
    columns = score_columns(models)
    scores = {
        name: F.col("scores.pred")[index] for index, name in enumerate(columns.values())
    }
    run_df = clicks.filter(F.col("run") == run)
    wide_df = run_df.withColumns({"label": F.col("scores.label")[0], **scores})
    with BlendAuc.prepared(select_role(wide_df, HOLDOUT), list(scores)) as evaluator:
        best_blend = search_grid(evaluator, step)
    disagreement_rows = [
        (run, *row) for row in pairwise_disagreement(wide_df, columns).collect()
    ]
    return (run, models, list(best_blend.weights), best_blend.auc), disagreement_rows
