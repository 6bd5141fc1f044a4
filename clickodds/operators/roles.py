"""Union the training, holdout and test logs so that features can be computed across all three."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.functions.logic import all_not_null, first_matching_name
from clickodds.operators.ordering import TableOrder
from clickodds.schema import (
    CLICK_SCHEMA,
    LABELLED_LOG_SCHEMA,
    ROLES,
    TEST,
    UNLABELLED_LOG_SCHEMA,
    conform_to_schema,
)

# Sort by role (training, holdout, test), then by id within each log.
UNION_ORDER = ("role_rank", "id")
TIME_ORDER = ("click_time", *UNION_ORDER)
DEVICE_OS_COLUMNS = ("device", "os")


def with_role(log: DataFrame, role: str) -> DataFrame:
    """Convert a log to the common schema: role, role_rank, id, the click columns and label."""
    if role == TEST:
        schema = UNLABELLED_LOG_SCHEMA
        id_col = "click_id"
        label = F.lit(None).cast("int")
    else:
        schema = LABELLED_LOG_SCHEMA
        id_col = "row_id"
        label = F.col("is_attributed")
    return conform_to_schema(log, schema, f"the {role} log").select(
        F.lit(role).alias("role"),
        F.lit(ROLES.index(role)).alias("role_rank"),
        F.col(id_col).alias("id"),
        *CLICK_SCHEMA,
        label.alias("label"),
    )


@dataclass(frozen=True)
class ClickLogs:
    """Click logs for training, evaluation (labelled holdout) and scoring (unlabelled test)."""

    train: DataFrame
    holdout: DataFrame
    test: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.train.sparkSession

    def pooled(self) -> DataFrame:
        """Union all logs with a role column. Raises if a log is missing a required column."""
        logs = (self.train, self.holdout, self.test)
        return reduce(DataFrame.unionByName, map(with_role, logs, ROLES))

    def stacked(self) -> DataFrame:
        """Union all logs with their original column names, numbering rows by ``UNION_ORDER``."""
        is_test = F.col("role") == TEST
        numbered_df = TableOrder(self.pooled(), UNION_ORDER).numbered("stack_position")
        return numbered_df.select(
            "stack_position",
            "role",
            F.when(~is_test, F.col("id")).alias("row_id"),
            F.when(is_test, F.col("id")).alias("click_id"),
            *CLICK_SCHEMA,
            F.col("label").alias("is_attributed"),
        )


def select_role(df: DataFrame, *roles: str) -> DataFrame:
    return df.filter(F.col("role").isin(*roles))


def has_device_and_os() -> Column:
    return all_not_null(DEVICE_OS_COLUMNS)


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    """Return the clicks with a non-null device and os, which the models require."""
    return clicks.filter(has_device_and_os())


def filter_invalid_clicks(clicks: DataFrame) -> DataFrame:
    """Return the clicks that ``filter_valid_clicks`` drops, each with a rejection reason."""
    reason = first_matching_name(
        {f"unknown_{name}": F.col(name).isNull() for name in DEVICE_OS_COLUMNS}
    )
    return clicks.filter(~has_device_and_os()).withColumn("reason", reason)
