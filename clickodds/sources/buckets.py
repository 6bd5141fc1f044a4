"""Hash bucketing for selective key lookups without shuffling the stored table.

Rows are sorted by the hash bucket of the first key column, so scans can skip Parquet pages for
other buckets. The lookup keys are then broadcast in a semi join to keep only matching rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickodds.operators.skew import fits_broadcast
from clickodds.session import run_concurrently

BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 2**14


def bucket_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and sort each partition by it in preparation for writing."""
    return df.withColumn(BUCKET_COLUMN, _bucket(keys)).sortWithinPartitions(
        BUCKET_COLUMN
    )


def filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a table prepared with ``bucket_by_keys`` to the keys in ``lookup_df``.

    ``lookup_df`` should be cheap to scan. If its keys are too large to broadcast, fall back to a
    shuffle join.
    """
    lookup_df = lookup_df.select(*keys)
    (buckets,), can_broadcast = run_concurrently(
        df.sparkSession,
        lookup_df.agg(F.collect_set(_bucket(keys))).first,
        partial(fits_broadcast, lookup_df),
    )
    if len(buckets) <= NUM_BUCKETS // 8:
        df = df.filter(f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets or [-1]))})")
    return df.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df, list(keys), "left_semi"
    )


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.hash(F.col(keys[0]).cast("string")), F.lit(NUM_BUCKETS))
