"""Schemas and value ranges for the tables shared between jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN, HOLDOUT, TEST = "train", "holdout", "test"
ROLES = (TRAIN, HOLDOUT, TEST)

CODE_COLUMNS = ("app", "device", "os", "channel")
MAX_CODE = 2**16 - 1
MAX_RAW_ID = 2**32 - 1

CLICK_SCHEMA = {
    "ip": "bigint",
    "app": "int",
    "device": "int",
    "os": "int",
    "channel": "int",
    "click_time": "timestamp_ntz",
}
LABELLED_CLICK_SCHEMA = {**CLICK_SCHEMA, "is_attributed": "int"}
LABELLED_LOG_SCHEMA = {"row_id": "bigint", **LABELLED_CLICK_SCHEMA}
UNLABELLED_LOG_SCHEMA = {"click_id": "bigint", **CLICK_SCHEMA}

PREDICTION_SCHEMA = {
    "model": "string",
    "fold": "int",
    "role": "string",
    "id": "bigint",
    "label": "int",
    "pred": "double",
}
SUBMISSION_SCHEMA = {"click_id": "bigint", "is_attributed": "double"}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise ``MissingColumnsError`` for ``input_name`` if any required column is missing."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], input_name: str
) -> DataFrame:
    """Select and cast the required columns in schema order, dropping all others."""
    require_columns(df.columns, schema, input_name)
    return df.select(*(F.col(name).cast(dtype) for name, dtype in schema.items()))


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
