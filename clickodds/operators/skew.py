"""Hot key detection, and broadcast and salted joins for skewed data."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickodds.session import (
    BROADCAST_BYTES,
    DEFAULT_SEED,
    HOT_KEY_ROWS,
    TASK_ROWS,
    bounded_task_count,
    run_concurrently,
    shuffle_partitions,
)

# Expected sample count for a key at the hot key threshold, giving about 10% estimation error.
SAMPLE_HITS_AT_THRESHOLD = 100
BYTES_PER_FIELD = 8

# Maps join key columns to their lookup table.
Lookups = Mapping[tuple[str, ...], DataFrame]


def build_hot_key_condition(
    table: DataFrame, keys: Sequence[str], row_count: int
) -> Column | None:
    """Return a predicate that matches rows with hot keys, or None if no key is hot.

    A key is hot if it alone would fill half a shuffle partition or two tasks of ``TASK_ROWS``, so
    few keys qualify. Sampling only affects a key's execution strategy, never the result.
    """
    spark = table.sparkSession
    max_rows_per_key = min(
        row_count // (2 * shuffle_partitions(spark)), 2 * TASK_ROWS.get(spark)
    )
    threshold = max(HOT_KEY_ROWS.get(spark), max_rows_per_key, 1)
    if row_count < threshold:
        return None
    fraction = min(1.0, SAMPLE_HITS_AT_THRESHOLD / threshold)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        table.select(*keys)
        .sample(fraction=fraction, seed=DEFAULT_SEED)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .collect()
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def measured_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size in bytes of a table of numbers, strings and numeric arrays."""
    row_bytes = F.lit(BYTES_PER_FIELD * (len(table.columns) + 1)).cast("bigint")
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += BYTES_PER_FIELD * F.coalesce(F.array_size(name) + 2, F.lit(0))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to check whether its size is within the broadcast threshold."""
    return measured_bytes(table) <= BROADCAST_BYTES.get(table.sparkSession)


def join_lookups(
    df: DataFrame, lookups: Lookups, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Left-join lookup tables with unique keys to a DataFrame whose join keys may be skewed.

    Lookups are broadcast smallest first while their combined size stays within the broadcast
    threshold. The rest use ``join_skewed``. Null keys never match.

    Size estimation scans the inputs, so pass materialized lookups. If ``df`` is expensive to
    compute, pass a cheap DataFrame with the same keys as ``skewed_like``.
    """
    spark = df.sparkSession
    key_source_df = df if skewed_like is None else skewed_like
    sizes = run_concurrently(
        spark, *(partial(measured_bytes, table) for table in lookups.values())
    )
    remaining_bytes = BROADCAST_BYTES.get(spark)
    broadcast_keys = set()
    for size, join_keys in sorted(zip(sizes, lookups)):
        if (remaining_bytes := remaining_bytes - size) >= 0:
            broadcast_keys.add(join_keys)
    for join_keys, lookup_df in lookups.items():
        if join_keys in broadcast_keys:
            df = df.join(F.broadcast(lookup_df), list(join_keys), "left")
        else:
            df = join_skewed(
                df, lookup_df, join_keys, "left", key_source_df, bounded=True
            )
    return df


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join a lookup table with few rows per key to a DataFrame whose join keys may be skewed.

    Rows with hot keys are salted across all partitions, and their lookup rows are replicated for
    each salt. The salt is a hash of the row, so partitioning is deterministic across task retries.
    Hot keys are detected in ``skewed_like`` (default: ``df``), which should be cheap to scan.

    ``bounded`` scales the partition count beyond the shuffle partitions as the row count grows.
    That forces a shuffle, so use it for lookups that are known to be too large to broadcast.
    """
    key_source_df = df if skewed_like is None else skewed_like
    spark = df.sparkSession
    row_count = key_source_df.count()
    num_partitions = max(
        shuffle_partitions(spark),
        bounded_task_count(spark, row_count) if bounded else 1,
    )

    def join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        if num_partitions > shuffle_partitions(spark):
            left = left.repartition(num_partitions, *on)
            right = right.repartition(num_partitions, *on)
        return left.join(right, list(on), how)

    is_hot_key = build_hot_key_condition(key_source_df, join_keys, row_count)
    if is_hot_key is None:
        return join(df, lookup_df, *join_keys)
    # Hot keys are identified by hash, so the join keys must have the same types on both sides.
    lookup_df = lookup_df.withColumns(
        {k: F.col(k).try_cast(df.schema[k].dataType) for k in join_keys}
    )
    num_salts = F.when(is_hot_key, num_partitions).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted_df, replicated_df, *join_keys, "_salt").drop("_salt")
