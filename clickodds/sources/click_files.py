"""Line-level schema validation for raw click files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickodds.functions import fields
from clickodds.functions.logic import all_of, any_of, first_matching_name
from clickodds.schema import CLICK_SCHEMA, CODE_COLUMNS, MAX_CODE, MAX_RAW_ID
from clickodds.sources.lines import (
    HEADER_LINE,
    data_lines,
    field,
    has_column,
    header_names,
    is_whole,
    with_verdict,
)

# Maximum allowed value for each ID column.
ID_LIMITS = {
    "click_id": MAX_RAW_ID,
    "ip": MAX_RAW_ID,
    **dict.fromkeys(CODE_COLUMNS, MAX_CODE),
}


def parse_clicks(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse files with all required columns into typed rows; invalid lines get a ``reason``."""
    columns = list(schema)
    readable_df = data_lines(lines_df, columns).filter(all_of(map(has_column, columns)))
    return with_verdict(
        _cast_columns(readable_df, columns), columns, _rejection_reason(columns)
    )


def unreadable_files(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Return the files skipped by ``parse_clicks``, with line counts and rejection reasons."""
    header = F.max(F.when(F.col("line_no") == HEADER_LINE, F.col("line_text")))
    missing = F.array_except(F.lit(list(schema)), header_names(F.col("header")))
    reason = F.when(F.col("header").isNull(), "no header").when(
        F.size(missing) > 0,
        F.concat(F.lit("header lacks "), F.array_join(missing, ", ")),
    )
    return (
        lines_df.groupBy("file_path")
        .agg(header.alias("header"), F.count(F.lit(1)).alias("line_count"))
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )


def audit_click_files(lines_df: DataFrame) -> DataFrame:
    """Report the line count and first line number for each file and validation result."""
    columns = [*CLICK_SCHEMA, "click_id", "is_attributed"]
    has_id_or_label = has_column("click_id") | has_column("is_attributed")
    status = F.when(
        ~(all_of(map(has_column, CLICK_SCHEMA)) & has_id_or_label), "bad_header"
    ).otherwise(F.coalesce(_rejection_reason(columns), F.lit("valid")))
    return (
        _cast_columns(data_lines(lines_df, columns), columns)
        .groupBy("file_path", status.alias("verdict"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def _cast_columns(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cast_exprs = {
        name: fields.unsigned(field(name), limit).cast(CLICK_SCHEMA.get(name, "bigint"))
        for name, limit in ID_LIMITS.items()
    }
    cast_exprs["click_time"] = fields.click_time(field("click_time"))
    cast_exprs["is_attributed"] = fields.label(field("is_attributed"))
    return lines_df.withColumns({name: cast_exprs[name] for name in columns})


def _rejection_reason(columns: Sequence[str]) -> Column:
    def any_invalid(*names: str) -> Column:
        return any_of(
            has_column(name) & F.col(name).isNull() for name in names if name in columns
        )

    return first_matching_name(
        {
            "field_count": ~is_whole(),
            "bad_id": any_invalid(*ID_LIMITS),
            "bad_time": any_invalid("click_time"),
            "bad_label": any_invalid("is_attributed"),
        }
    )
