"""Replay a stored table through a streaming job, for backfills or testing on historical data."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickodds.schema import conform_to_schema
from clickodds.sources.parquet import write_table
from clickodds.streaming.base import StreamJob

MIN_BATCHES = 3
ROWS_PER_BATCH = 100_000_000


def replay(job: StreamJob, df: DataFrame, order_by: str) -> DataFrame:
    """Replay a DataFrame through a new job's ``inbox`` in ascending ranges of ``order_by``.

    The job starts and stops once per range, like a scheduled job. Each range is processed as one
    batch because its files are unordered. Returns the job's result; files added to the inbox later
    are processed from the same checkpoint.
    """
    df = conform_to_schema(df, job.input_types, "the replayed table")
    input_dir = f"{job.output}/inbox"
    num_batches = max(MIN_BATCHES, df.count() // ROWS_PER_BATCH)
    for batch_number, in_range in enumerate(
        _range_conditions(df, order_by, num_batches), start=1
    ):
        write_table(
            df.filter(in_range), f"{input_dir}/delivery_{batch_number}", numbered=True
        )
        job.catch_up(job.watch(input_dir, batch_bytes=None))
    return job.result()


def _range_conditions(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Return predicates for ranges of roughly equal row count. Each row matches exactly one."""
    fractions = [i / num_ranges for i in range(1, num_ranges)]
    quantiles = df.agg(F.percentile_approx(column, fractions, 30 * num_ranges)).first()[
        0
    ]
    upper_bounds = [
        F.col(column).isNull() | (F.col(column) <= q)
        for q in sorted(set(quantiles or []))
    ]
    bounds = [F.lit(False), *upper_bounds, F.lit(True)]
    return [~lower & upper for lower, upper in pairwise(bounds)]
