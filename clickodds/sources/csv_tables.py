"""Read and write order-sensitive click logs and submissions as well-formed CSV with headers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.functions.fields import without_zero_fraction
from clickodds.schema import SUBMISSION_SCHEMA, conform_to_schema, to_ddl
from clickodds.session import shuffle_partitions
from clickodds.sources.lines import number_file_rows
from clickodds.sources.parquet import partitioned_writer

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
MAX_ORDERED_FILES = 100_000


def write_csv(table: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write CSV with a header, timestamps as ``yyyy-MM-dd HH:mm:ss`` and nulls as empty fields."""
    timestamp_cols = [name for name, dtype in table.dtypes if dtype == "timestamp_ntz"]
    formatted_df = table.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_cols}
    )
    partitioned_writer(formatted_df, partition_by).csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read CSV files with identical headers, selecting and casting the schema's columns by name.

    Integers may be formatted as floats, such as ``1.0``. Use the ingestion jobs for files that
    may have inconsistent headers or malformed lines.
    """
    raw_df = spark.read.csv(path, header=True, enforceSchema=False)
    integer_cols = [
        name for name in raw_df.columns if schema.get(name) in ("int", "bigint")
    ]
    normalized_cols = {
        name: without_zero_fraction(F.col(name)) for name in integer_cols
    }
    return conform_to_schema(raw_df.withColumns(normalized_cols), schema, path)


def write_ordered_csv(
    table: DataFrame, path: str, key: str, num_files: int | None = None
) -> None:
    """Write CSV sorted by ``key`` within and across part files, omitting the key column."""
    num_files = min(
        num_files or max(2, shuffle_partitions(table.sparkSession)), MAX_ORDERED_FILES
    )
    write_csv(
        table.repartitionByRange(num_files, key).sortWithinPartitions(key).drop(key),
        path,
    )


def read_numbered_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str], position_col: str
) -> DataFrame:
    """Read keyless CSV files and add a zero-based row index across files in filename order."""
    indexed_df = number_file_rows(
        read_csv(spark, path, schema), position_col, across_files=True
    )
    return indexed_df.select(position_col, *schema)


def write_submission(scores_df: DataFrame, path: str) -> DataFrame:
    """Write ``click_id`` and ``is_attributed`` sorted by ``click_id``, then read them back."""
    write_csv(
        conform_to_schema(scores_df, SUBMISSION_SCHEMA, "the submission").orderBy(
            "click_id"
        ),
        path,
    )
    return read_submission(scores_df.sparkSession, path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schema=to_ddl(SUBMISSION_SCHEMA), header=True)


def as_submission(predictions_df: DataFrame) -> DataFrame:
    """Rename ``id`` and ``pred`` in test predictions to match the submission schema."""
    return predictions_df.withColumnsRenamed(
        {"id": "click_id", "pred": "is_attributed"}
    )
