"""Parsers for the CSV output of earlier training runs. A file's path identifies its contents.

    RUN/output/MODEL/fold_N/oof_pred.csv     one fold's holdout scores: is_attributed, pred
    RUN/output/MODEL/fold_N/test_pred.csv    one fold's test scores: click_id, pred
    RUN/FOLDER/MODEL_oof_AUC.csv             averaged holdout scores: is_attributed, pred
    RUN/FOLDER/MODEL_test.csv                averaged test scores: click_id, is_attributed
    RUN/data/NAME.csv                        a final submission: click_id, is_attributed

Each parser returns every data line of its files, with typed values or a rejection ``reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickodds.functions import fields
from clickodds.functions.logic import first_matching_name
from clickodds.operators.skew import join_lookups
from clickodds.schema import HOLDOUT, TEST, conform_to_schema
from clickodds.sources.lines import (
    data_lines,
    field,
    has_column,
    is_whole,
    with_verdict,
)

FOLD_FILE_PATTERN = fields.whole(
    r"[^/]+/output/([^/]+)/fold_([0-9]{1,9})/(oof|test)_pred\.csv"
)
AVERAGE_FILE_PATTERN = fields.whole(
    r"[^/]+/([^/]+)/([^/]*)_(?:oof_([0-9]+\.[0-9]+)|test)\.csv"
)
SUBMISSION_FILE_PATTERN = fields.whole(r"[^/]+/data/([^/]+)\.csv")
CHOICE_SCHEMA = {"model": "string", "folder": "string"}


def run_folder() -> Column:
    return F.substring_index("file_path", "/", 1)


def parse_fold_predictions(lines: DataFrame) -> DataFrame:
    """Parse fold scores. Holdout files have no key, so ``row_position`` includes invalid lines."""
    metadata_cols = {
        "row_position": F.col("line_no") - 2,
        "model": _path_part(FOLD_FILE_PATTERN, 1),
        "fold": _path_part(FOLD_FILE_PATTERN, 2).try_cast("int"),
        "role": F.when(_path_part(FOLD_FILE_PATTERN, 3) == "oof", HOLDOUT).otherwise(
            TEST
        ),
    }
    return _parse(_files(lines, FOLD_FILE_PATTERN), metadata_cols, test_score="pred")


def parse_submissions(lines: DataFrame) -> DataFrame:
    """Parse final submissions, naming each after its file."""
    metadata_cols = {
        "submission": _path_part(SUBMISSION_FILE_PATTERN, 1),
        "role": F.lit(TEST),
    }
    parsed_df = _parse(
        _files(lines, SUBMISSION_FILE_PATTERN),
        metadata_cols,
        test_score="is_attributed",
    )
    return parsed_df.drop("role", "label").withColumnRenamed("pred", "is_attributed")


def parse_chosen_averages(lines: DataFrame, choices: DataFrame) -> DataFrame:
    """Parse each model's averaged scores from its selected folder. Names must match exactly."""
    lookup_df = (
        conform_to_schema(choices, CHOICE_SCHEMA, "the choices")
        .distinct()
        .withColumn("chosen", F.lit(True))
    )
    filename_auc = _path_part(AVERAGE_FILE_PATTERN, 3)
    metadata_cols = {
        "model": F.col("model"),
        "role": F.when(filename_auc == "", TEST).otherwise(HOLDOUT),
        "named_auc": F.when(filename_auc != "", filename_auc.cast("double")),
    }
    selected_lines = join_lookups(
        _average_files(lines), {tuple(CHOICE_SCHEMA): lookup_df}
    ).filter("chosen")
    return _parse(selected_lines, metadata_cols, test_score="is_attributed")


def choices_without_files(lines: DataFrame, choices: DataFrame) -> DataFrame:
    available_df = _average_files(lines.select("file_path").distinct())
    return conform_to_schema(choices, CHOICE_SCHEMA, "the choices").join(
        available_df, list(CHOICE_SCHEMA), "left_anti"
    )


def _files(lines: DataFrame, pattern: str) -> DataFrame:
    return lines.filter(F.col("file_path").rlike(pattern))


def _path_part(pattern: str, group: int) -> Column:
    return F.regexp_extract("file_path", pattern, group)


def _average_files(lines: DataFrame) -> DataFrame:
    return _files(lines, AVERAGE_FILE_PATTERN).withColumns(
        {
            "folder": _path_part(AVERAGE_FILE_PATTERN, 1),
            "model": _path_part(AVERAGE_FILE_PATTERN, 2),
        }
    )


def _parse(
    lines: DataFrame, metadata_cols: dict[str, Column], test_score: str
) -> DataFrame:
    """Parse label and score from holdout lines, and click_id and ``test_score`` from test lines."""
    is_test = F.col("role") == TEST
    value_cols = {
        "click_id": F.when(is_test, fields.exported_id(field("click_id"))),
        "label": F.when(~is_test, fields.exported_label(field("is_attributed"))),
        "pred": fields.probability(
            F.when(is_test, field(test_score)).otherwise(field("pred"))
        ),
    }
    has_required_cols = F.when(
        is_test, has_column("click_id") & has_column(test_score)
    ).otherwise(has_column("is_attributed") & has_column("pred"))
    reason = first_matching_name(
        {
            "bad_header": ~has_required_cols,
            "field_count": ~is_whole(),
            "bad_id": is_test & F.col("click_id").isNull(),
            "bad_label": ~is_test & F.col("label").isNull(),
            "bad_score": F.col("pred").isNull(),
        }
    )
    parsed_df = data_lines(lines, ["click_id", "is_attributed", "pred"]).withColumns(
        metadata_cols
    )
    return with_verdict(
        parsed_df.withColumns(value_cols), [*metadata_cols, *value_cols], reason
    )
