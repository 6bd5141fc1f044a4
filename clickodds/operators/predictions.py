"""The long-format prediction table (one row per model, fold, role and id) and its pivots.

Rows are always matched by id, never by position, and duplicate rows are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickodds.functions.logic import all_not_null
from clickodds.functions.probability import is_usable, valid_score_or_null
from clickodds.schema import HOLDOUT, PREDICTION_SCHEMA, TEST, conform_to_schema
from clickodds.session import repartition_by_row_count

FILE_KEY = ("model", "fold", "role")
CLICK_KEY = ("role", "id")
# The model and fold whose labels take precedence when prediction files disagree.
LABEL_FILE = ("baseline", 1)


def holdout_predictions(scores: DataFrame) -> DataFrame:
    """Convert holdout scores (row_id, model, fold, is_attributed, pred) to the prediction schema."""
    renamed_df = scores.withColumnsRenamed({"row_id": "id", "is_attributed": "label"})
    return conform_to_schema(
        renamed_df.withColumn("role", F.lit(HOLDOUT)),
        PREDICTION_SCHEMA,
        "the holdout scores",
    )


def unlabelled_predictions(scores: DataFrame, **extra_types: str) -> DataFrame:
    """Convert test scores (click_id, model, fold, pred) to the prediction schema.

    ``extra_types`` maps any additional columns to their data types.
    """
    renamed_df = scores.withColumnRenamed("click_id", "id")
    test_df = renamed_df.withColumns({"role": F.lit(TEST), "label": F.lit(None)})
    return conform_to_schema(
        test_df, {**PREDICTION_SCHEMA, **extra_types}, "the test scores"
    )


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.dropDuplicates([*FILE_KEY, "id"])


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Filter to predictions in [0, 1] and deduplicate them."""
    return deduplicate_predictions(predictions.filter(is_usable(F.col("pred"))))


def matches_model_fold(model_and_fold: tuple[str, int]) -> Column:
    model, fold = model_and_fold
    return (F.col("model") == model) & (F.col("fold") == fold)


def reference_label(label_file: tuple[str, int] | None) -> Column:
    """Return an aggregate that takes a click's label from ``label_file``, or any file if None."""
    return F.max(
        "label"
        if label_file is None
        else F.when(matches_model_fold(label_file), F.col("label"))
    )


def check_alignment(
    predictions: DataFrame, label_file: tuple[str, int] | None = LABEL_FILE
) -> DataFrame:
    """Count duplicate rows, missing ids, invalid scores and label mismatches per file."""
    partitioned_df = repartition_by_row_count(
        predictions, predictions.count(), *CLICK_KEY
    )
    deduplicated_df = partitioned_df.groupBy(*FILE_KEY, "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("label").alias("label"),
        F.max(is_usable(F.col("pred"))).alias("usable"),
    )
    # After deduplication, each click has at most one row per file.
    click_window = Window.partitionBy(*CLICK_KEY)
    flagged_df = deduplicated_df.withColumns(
        {
            "deviates": F.col("label")
            != reference_label(label_file).over(click_window),
            "first_sight": F.row_number().over(click_window.orderBy("model", "fold"))
            == 1,
        }
    )
    file_stats_df = flagged_df.groupBy(*FILE_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("ids"),
        F.count_if("first_sight").alias("new_ids"),
        F.count_if(~F.col("usable")).alias("unusable_ids"),
        F.count_if("deviates").alias("label_mismatches"),
    )
    error_counts = {
        "repeated_rows": F.col("row_count") - F.col("ids"),
        "missing_ids": F.sum("new_ids").over(Window.partitionBy("role")) - F.col("ids"),
        "unusable_ids": F.col("unusable_ids"),
        "label_mismatches": F.col("label_mismatches"),
    }
    return (
        file_stats_df.withColumns(error_counts)
        .select("role", "model", "fold", "row_count", *error_counts)
        .withColumn("aligned", F.greatest(*error_counts) == 0)
    )


def stacking_columns(
    models: Sequence[str], folds: Sequence[int]
) -> dict[str, tuple[str, int]]:
    """Map each feature column of a stacking matrix to its model and fold."""
    return {
        f"feat_{model}_x{fold}": (model, fold) for model in models for fold in folds
    }


def stacking_matrix(
    predictions: DataFrame,
    models: Sequence[str],
    folds: Sequence[int],
    label_file: tuple[str, int] | None = None,
) -> DataFrame:
    """Pivot to one row per role and id and one column per model and fold, nulling invalid scores.

    ``label`` comes from ``label_file`` if given. Otherwise it is the label shared by all files, or
    null if they disagree. ``complete`` flags rows that have every score and, for holdout, a label.
    """
    columns = stacking_columns(models, folds)
    if label_file is None:
        label = F.when(F.min("label") == F.max("label"), F.min("label"))
    else:
        label = reference_label(label_file)
    scores = (
        F.max(F.when(matches_model_fold(key), F.col("pred"))).alias(name)
        for name, key in columns.items()
    )
    wide_df = (
        predictions.filter(F.col("model").isin(*models) & F.col("fold").isin(*folds))
        .withColumn("pred", valid_score_or_null(F.col("pred")))
        .groupBy(*CLICK_KEY)
        .agg(label.alias("label"), *scores)
    )
    is_complete = all_not_null(columns) & ~is_missing_label()
    return wide_df.select(*CLICK_KEY, "label", is_complete.alias("complete"), *columns)


def is_missing_label() -> Column:
    return (F.col("role") == HOLDOUT) & F.col("label").isNull()


def score_columns(names: Sequence[str]) -> dict[str, str]:
    """Map model or submission names, which may be arbitrary text, to safe column names."""
    return {name: f"score_{index}" for index, name in enumerate(names, start=1)}


def align_submissions(submissions: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot the named submissions' valid scores into ``score_columns``, one row per click_id."""
    score = valid_score_or_null(F.col("is_attributed"))
    agg_exprs = (
        F.max(F.when(F.col("submission") == name, score)).alias(column)
        for name, column in score_columns(names).items()
    )
    return (
        submissions.filter(F.col("submission").isin(*names))
        .groupBy("click_id")
        .agg(*agg_exprs)
    )
