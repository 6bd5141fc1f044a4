"""Queries that split a click log randomly or by position, or union multiple logs."""

from pyspark.sql import DataFrame, SparkSession

from clickodds.operators.ordering import TableOrder
from clickodds.operators.splits import split_at_random, split_chunks, split_tail
from clickodds.plans.splitting import split_log
from clickodds.queries.shared_sql import POOLED_LOGS
from clickodds.schema import LABELLED_CLICK_SCHEMA
from clickodds.sources.scratch import scratch_folder
from clickodds.sources.tables import read_click_logs, read_table

# Row range used for training on a full-size log; shorter logs use their middle 50%.
TRAINING_RANGE = (50_000_000, 150_000_000)

_NUMBERED = """numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS row_position, count(*) OVER () AS n
    FROM train_clicks
)"""


def split_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the training log into one chunk and a holdout, round-tripped through CSV."""
    return split_log(read_table(spark, data_dir, "train_clicks"), scratch_folder(spark))


def split_nine_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each click to one of nine equal training chunks or a shared holdout."""
    split_df = split_chunks(read_table(spark, data_dir, "train_clicks"), chunks=9)
    return split_df.select("row_id", "split", "split_position")


def split_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the training log, reserving exactly 10% for early stopping."""
    split_df = split_at_random(read_table(spark, data_dir, "train_clicks"))
    return split_df.select("row_id", "split", "is_attributed")


VALIDATION_TAIL_SQL = f"""
WITH {_NUMBERED}
SELECT row_id, row_position, if(row_position < 19 * n // 20, 'fit', 'validation') AS split
FROM numbered
"""


def split_validation_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training log in row order, reserving the last 5% for validation."""
    split_df = split_tail(
        read_table(spark, data_dir, "train_clicks"), position="row_position"
    )
    return split_df.select("row_id", "row_position", "split")


ROW_RANGE_SQL = f"""
WITH {_NUMBERED}
SELECT row_id, row_position, ip, app, device, os, channel, click_time, is_attributed
FROM numbered
WHERE row_position >= least(50000000, n // 4) AND row_position < least(150000000, 3 * n // 4)
"""


def take_row_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the training log by row position using ``TRAINING_RANGE``."""
    order = TableOrder(read_table(spark, data_dir, "train_clicks"), ["row_id"])
    start = min(TRAINING_RANGE[0], order.row_count // 4)
    stop = min(TRAINING_RANGE[1], 3 * order.row_count // 4)
    range_df = order.between(start, stop, "row_position")
    return range_df.select("row_id", "row_position", *LABELLED_CLICK_SCHEMA)


STACKED_ROLES_SQL = f"""
WITH {POOLED_LOGS}
SELECT row_number() OVER (ORDER BY role_rank, id) - 1 AS stack_position, role,
    if(role <> 'test', id, NULL) AS row_id, if(role = 'test', id, NULL) AS click_id,
    ip, app, device, os, channel, click_time, label AS is_attributed
FROM pooled
"""


def stack_click_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three logs and number the rows, with ``role`` identifying the source log."""
    return read_click_logs(spark, data_dir).stacked()
