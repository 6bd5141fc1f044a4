"""Export fold scores and their averages as CSV files, for tools that match rows by position.

    output/MODEL/fold_N/oof_pred.csv     is_attributed, pred
    output/MODEL/fold_N/test_pred.csv    click_id, pred
    FOLDER/MODEL_oof_AUC.csv             is_attributed, pred
    FOLDER/MODEL_test.csv                click_id, is_attributed

Every file has one line per id in its role, in ascending order, with empty fields for missing
values. Rows are range-partitioned by id, sorted and written in parallel, and the resulting part
files are concatenated.
"""

import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.functions.probability import ticks, valid_score_or_null
from clickodds.operators.averaging import LOGIT, SIMPLE, average_folds
from clickodds.operators.metrics import roc_auc
from clickodds.operators.predictions import (
    CLICK_KEY,
    LABEL_FILE,
    deduplicate_predictions,
)
from clickodds.operators.skew import join_lookups
from clickodds.schema import HOLDOUT, TEST
from clickodds.session import (
    bounded_task_count,
    repartition_by_row_count,
    run_concurrently,
    create_small_df,
)
from clickodds.sources.folders import OutputFolder
from clickodds.sources.lines import number_file_rows
from clickodds.sources.parquet import write_table
from clickodds.sources.paths import SharedPath, TemporaryFolder
from clickodds.sources.scratch import materialize

AVERAGE_FOLDERS = {SIMPLE: "simple_ave", LOGIT: "exponential_ave"}
FOLDER_NAME_PATTERN = re.compile(r"(?!\.{1,2}\Z)[^/:\x00]+")
MAX_NAME_BYTES = 220
PART_NAME_PATTERN = re.compile(r"part-(\d+)-.*[.-]c(\d+)\.txt")
# Multiplier for the usual rows per task, since each task writes a part of every file in its role.
WRITER_SIZE = 4
FILE_KEY = ("model", "source", "role")
LINE_SCHEMA = (
    "model string, source string, role string, row_position bigint, click_id bigint, label int, "
    "pred double, named_auc double"
)


class ExportedFile(NamedTuple):
    """Metadata for an exported CSV file.

    ``source`` is the fold or average folder, and ``auc`` is the formatted AUC in the file name.
    """

    role: str
    model: str
    source: str
    auc: str | None

    @property
    def is_average(self) -> bool:
        return self.source in AVERAGE_FOLDERS.values()

    @property
    def path(self) -> str:
        if not self.is_average:
            file_name = "test_pred.csv" if self.role == TEST else "oof_pred.csv"
            return f"output/{self.model}/{self.source}/{file_name}"
        suffix = "test" if self.role == TEST else f"oof_{self.auc or 'none'}"
        return f"{self.source}/{self.model}_{suffix}.csv"

    @property
    def header(self) -> str:
        if self.role == HOLDOUT:
            return "is_attributed,pred"
        return "click_id,is_attributed" if self.is_average else "click_id,pred"


def export_predictions(
    predictions: DataFrame,
    output_path: str,
    label_file: tuple[str, int] | None = LABEL_FILE,
) -> DataFrame:
    """Publish the CSV files under ``files``, and the ids without a valid score under ``gaps``.

    Files with no valid scores are skipped. Returns the data rows read back from the files, with
    their ``row_position`` and the AUC in the file name. Each run publishes a new version that
    contains no files from previous runs.
    """
    spark = predictions.sparkSession
    for (model,) in predictions.select("model").distinct().collect():
        if (
            not FOLDER_NAME_PATTERN.fullmatch(model or "")
            or len(model.encode()) > MAX_NAME_BYTES
        ):
            raise ValueError(f"the model name {model!r} cannot be the name of a folder")

    with OutputFolder(spark, output_path).publish() as version:
        scores = materialize(_folds_and_averages(predictions, label_file))
        if not (files := _list_export_files(scores)):
            return create_small_df(spark, [], LINE_SCHEMA)
        manifest_df = create_small_df(
            spark,
            [(number, *file, file.header) for number, file in enumerate(files)],
            "file_no int, role string, model string, source string, auc string, header string",
        )
        staging = TemporaryFolder(spark, version.path)
        _write_parts(
            _build_file_id_grid(scores, manifest_df), f"{staging.location}/parts"
        )
        parts_path, gaps_path = (
            f"{staging.location}/parts/is_gap={flag}" for flag in ("false", "true")
        )
        write_table(_read_gaps(gaps_path, manifest_df), version / "gaps")
        folder = f"{staging.location}/files"
        concat_tasks = (
            partial(_concat_parts, spark, parts_path, folder, number)
            for number in range(len(files))
        )
        staged_paths = run_concurrently(spark, *concat_tasks)
        exported_df = write_table(
            _read_lines(folder, manifest_df), version / "lines", numbered=True
        )
        for file, staged_path in zip(files, staged_paths):
            SharedPath(spark, version / f"files/{file.path}").take_over(staged_path)
        staging.remove()
    return exported_df


def _folds_and_averages(
    predictions: DataFrame, label_file: tuple[str, int] | None
) -> DataFrame:
    keys = ["model", *CLICK_KEY, "label"]
    # Averaging starts with the same shuffle, so Spark reuses the exchange for both branches.
    partitioned_df = repartition_by_row_count(
        predictions, predictions.count(), *CLICK_KEY
    )
    folds_df = deduplicate_predictions(partitioned_df).select(
        *keys,
        F.concat(F.lit("fold_"), F.col("fold")).alias("source"),
        valid_score_or_null(F.col("pred")).alias("pred"),
    )
    averages_df = average_folds(predictions, label_file).filter("folds > 0")
    renamed_df = averages_df.withColumnsRenamed(AVERAGE_FOLDERS)
    return folds_df.union(
        renamed_df.unpivot(keys, list(AVERAGE_FOLDERS.values()), "source", "pred")
    )


def _list_export_files(scores: DataFrame) -> list[ExportedFile]:
    valid_df = scores.filter(F.col("pred").isNotNull())
    averages_df = valid_df.filter(F.col("source").isin(*AVERAGE_FOLDERS.values()))
    auc_df = roc_auc(
        averages_df.filter("label IS NOT NULL"), FILE_KEY, ticks(F.col("pred"))
    )
    files_df = (
        valid_df.select(*FILE_KEY).distinct().join(auc_df, list(FILE_KEY), "left")
    )
    return sorted(
        ExportedFile(role, model, source, None if auc is None else f"{auc:.12f}")
        for model, source, role, auc in files_df.select(*FILE_KEY, "auc").collect()
    )


def _build_file_id_grid(scores: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return one row per output line, including headers, range-partitioned by role and id."""
    joined_df = join_lookups(
        scores, {FILE_KEY: manifest_df.select(*FILE_KEY, "file_no")}
    )
    rows_df = joined_df.select(
        *CLICK_KEY, F.lit(True).alias("is_data"), "file_no", "label", "pred"
    )
    headers_df = manifest_df.select("role", F.lit(False).alias("is_data"))
    rows_df = rows_df.unionByName(headers_df, allowMissingColumns=True)
    num_partitions = bounded_task_count(
        scores.sparkSession, scores.count() // WRITER_SIZE
    )
    partitioned_df = rows_df.repartitionByRange(
        *([num_partitions] if num_partitions > 1 else []), *CLICK_KEY
    )

    map_entry = F.when(
        F.col("file_no").isNotNull(), F.struct("file_no", F.struct("label", "pred"))
    )
    scores_by_file = F.map_from_entries(F.collect_list(map_entry))
    clicks = partitioned_df.groupBy(*CLICK_KEY, "is_data").agg(
        scores_by_file.alias("own")
    )
    files_agg = F.collect_list(F.struct("file_no", "header")).alias("files")
    # Only a broadcast join preserves the range partitioning. The manifest has one row per file.
    return (
        clicks.join(
            F.broadcast(manifest_df.groupBy("role").agg(files_agg)), "role", "left"
        )
        .select(*CLICK_KEY, "is_data", "own", F.inline("files"))
        .withColumn("cell", F.try_element_at("own", "file_no"))
        .select("file_no", *CLICK_KEY, "is_data", "header", "cell.label", "cell.pred")
    )


def _write_parts(grid_df: DataFrame, folder: str) -> None:
    """Write sorted part files for each CSV, and the ids with missing scores under ``is_gap=true``."""
    first_field = F.when(F.col("role") == TEST, F.col("id")).otherwise(F.col("label"))
    fields = F.array(first_field.cast("string"), F.col("pred").cast("string"))
    line = (
        F.when(F.col("is_gap"), F.col("id").cast("string"))
        .when(F.col("is_data"), F.array_join(fields, ",", ""))
        .otherwise(F.col("header"))
    )
    is_missing_score = F.col("is_data") & F.col("pred").isNull()
    is_gap = F.explode(
        F.when(is_missing_score, F.lit([False, True])).otherwise(F.lit([False]))
    )
    sort_keys = ("is_gap", "file_no", "is_data", "id")
    lines = grid_df.withColumn("is_gap", is_gap).select(*sort_keys, line.alias("line"))
    sorted_df = lines.sortWithinPartitions(*sort_keys).drop("is_data", "id")
    sorted_df.write.partitionBy("is_gap", "file_no").text(folder)


def _read_gaps(folder: str, manifest_df: DataFrame) -> DataFrame:
    spark = manifest_df.sparkSession
    schema = "line string, file_no int"
    has_gaps = SharedPath(spark, folder).exists()
    ids_df = (
        spark.read.schema(schema).text(folder)
        if has_gaps
        else create_small_df(spark, [], schema)
    )
    joined_df = join_lookups(ids_df, {("file_no",): manifest_df})
    return joined_df.select(*FILE_KEY, F.col("line").try_cast("bigint").alias("id"))


def _concat_parts(
    spark: SparkSession, parts: str, folder: str, number: int
) -> SharedPath:
    """Concatenate part files into one file under ``folder``, ordered by task and file counter."""
    partition_path = f"{parts}/file_no={number}"
    part_names = SharedPath(spark, partition_path).child_names()
    part_names.sort(
        key=lambda name: tuple(map(int, PART_NAME_PATTERN.fullmatch(name).groups()))
    )
    merged_path = SharedPath(spark, f"{partition_path}/whole.txt")
    merged_path.concatenate(
        [SharedPath(spark, f"{partition_path}/{name}") for name in part_names]
    )
    staged_path = SharedPath(spark, f"{folder}/file_no={number}/whole.txt")
    staged_path.take_over(merged_path)
    return staged_path


def _read_lines(folder: str, manifest_df: DataFrame) -> DataFrame:
    raw_df = manifest_df.sparkSession.read.schema("line string, file_no int").text(
        folder
    )
    first_field, last_field = (
        F.nullif(F.substring_index("line", ",", index), F.lit("")) for index in (1, -1)
    )
    parsed_df = raw_df.select(
        "file_no",
        first_field.try_cast("bigint").alias("first"),
        last_field.try_cast("double").alias("pred"),
    )
    lines = number_file_rows(parsed_df, "line_no", across_files=False).filter(
        "line_no > 0"
    )
    return join_lookups(lines, {("file_no",): manifest_df}).select(
        *FILE_KEY,
        (F.col("line_no") - 1).alias("row_position"),
        F.when(F.col("role") == TEST, F.col("first")).alias("click_id"),
        F.when(F.col("role") == HOLDOUT, F.col("first").cast("int")).alias("label"),
        "pred",
        F.col("auc").cast("double").alias("named_auc"),
    )
