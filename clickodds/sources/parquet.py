"""Parquet read and write helpers. Existing paths are never overwritten."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def partitioned_writer(
    table: DataFrame, partition_by: tuple[str, ...]
) -> DataFrameWriter:
    """Return a partitioned writer, URL-encoding string partition values for portable paths."""
    encoded_cols = {
        name: F.url_encode(name) for name in _text_columns(table.schema, partition_by)
    }
    return table.withColumns(encoded_cols).write.partitionBy(*partition_by)


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Read a table written by ``write_table``, even if it is empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    decoded_cols = {
        name: F.coalesce(F.url_decode(name), F.lit(""))
        for name in _text_columns(schema, partition_by)
    }
    return (
        spark.read.schema(schema)
        .parquet(path)
        .withColumns(decoded_cols)
        .select(*schema.names)
    )


def write_table(
    table: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    numbered: bool = False,
) -> DataFrame:
    """Write a new Parquet table and read it back, truncating its lineage.

    ``numbered`` enables Parquet v2 delta encoding, which stores sequential integers compactly.
    """
    options = {"parquet.writer.version": "v2"} if numbered else {}
    partitioned_writer(table, partition_by).options(**options).parquet(path)
    return read_stored(table.sparkSession, path, table.schema, partition_by)


def _text_columns(schema: StructType, columns: tuple[str, ...]) -> list[str]:
    return [name for name in columns if isinstance(schema[name].dataType, StringType)]
