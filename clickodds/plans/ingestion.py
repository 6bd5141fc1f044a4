"""Ingest raw CSV files into typed tables, quarantining each invalid line with a reason.

``source`` is a directory of CSV files or a DataFrame of their lines. Each run publishes a new
version of ``output`` containing ``lines/status=accepted`` and ``lines/status=quarantined``, so a
rerun replaces the table instead of appending to it. Source files that contribute no lines to
either partition are listed with a reason in ``skipped_files``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.schema import LABELLED_CLICK_SCHEMA, UNLABELLED_LOG_SCHEMA
from clickodds.session import run_concurrently
from clickodds.sources import score_files
from clickodds.sources.click_files import parse_clicks, unreadable_files
from clickodds.sources.folders import OutputFolder
from clickodds.sources.lines import read_lines, source_files
from clickodds.sources.parquet import write_table
from clickodds.sources.quarantine import sort_out

Source = DataFrame | str


def ingest_labelled(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Ingest click files that have a label column."""
    return _ingest_clicks(spark, source, LABELLED_CLICK_SCHEMA, output)


def ingest_unlabelled(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Ingest click files that have a ``click_id`` column."""
    return _ingest_clicks(spark, source, UNLABELLED_LOG_SCHEMA, output)


def ingest_fold_predictions(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Ingest per-fold score files from previous runs."""
    parsed = score_files.parse_fold_predictions(read_lines(spark, source))
    return _publish_scores(parsed, source, output)


def ingest_submissions(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Ingest completed submission files."""
    return _publish_scores(
        score_files.parse_submissions(read_lines(spark, source)), source, output
    )


def ingest_chosen_averages(
    spark: SparkSession, source: Source, choices: DataFrame, output: str
) -> DataFrame:
    """Ingest each model's chosen average, reporting choices with no file in ``unmet_choices``."""
    lines = read_lines(spark, source)
    unmatched_choices = score_files.choices_without_files(lines, choices)
    parsed = score_files.parse_chosen_averages(lines, choices)
    return _publish_scores(parsed, source, output, unmet_choices=unmatched_choices)


def _ingest_clicks(
    spark: SparkSession, source: Source, schema: Mapping[str, str], output: str
) -> DataFrame:
    lines = read_lines(spark, source)
    skipped = unreadable_files(lines, schema)
    if isinstance(source, str):
        unread_files = _find_skipped_files(lines, source, "empty or no CSV file")
        skipped = skipped.unionByName(unread_files, allowMissingColumns=True)
    return _publish(parse_clicks(lines, schema), output, skipped_files=skipped)


def _publish_scores(
    parsed: DataFrame, source: Source, output: str, **reports: DataFrame
) -> DataFrame:
    skipped = _find_skipped_files(
        parsed, source, "not wanted by its path, or without data"
    )
    return _publish(parsed, output, skipped_files=skipped, **reports)


def _find_skipped_files(lines: DataFrame, source: Source, reason: str) -> DataFrame:
    loaded = lines.select("file_path").distinct()
    skipped = source_files(lines.sparkSession, source).join(
        loaded, "file_path", "left_anti"
    )
    return skipped.withColumn("reason", F.lit(reason))


def _publish(parsed: DataFrame, output: str, **reports: DataFrame) -> DataFrame:
    spark = parsed.sparkSession
    with OutputFolder(spark, output).publish() as version:
        accepted, *_ = run_concurrently(
            spark,
            partial(sort_out, parsed, version / "lines"),
            *(
                partial(write_table, report, version / name)
                for name, report in reports.items()
            ),
        )
    return accepted.drop("line_text")
