"""Summary statistics for large tables, used to choose class weights and model sizes."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickodds.functions.logic import all_not_null
from clickodds.operators.features import GroupAggregate
from clickodds.operators.group_features import group_by_keys, aggregate_groups

# 2**14 HyperLogLog buckets give a 0.8% standard error, and near-exact counts at low cardinality.
SKETCH_BITS = 14


class ClassCounts(NamedTuple):
    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str = "label") -> "ClassCounts":
        return cls(*df.agg(*class_count_aggregates(label_col)).first())

    @property
    def rows(self) -> int:
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        return self.positives > 0 and self.negatives > 0


def class_count_aggregates(label_col: str = "label") -> tuple[Column, Column]:
    """Return aggregate expressions for the ``positives`` and ``negatives`` counts."""
    return (
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )


def class_balance(**logs: DataFrame) -> DataFrame:
    """Compute class counts and the balancing weight for each named log and overall (``all``)."""
    count_exprs = class_count_aggregates("is_attributed")
    count_dfs = (
        log.agg(*count_exprs).withColumn("role", F.explode(F.lit([name, "all"])))
        for name, log in logs.items()
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        reduce(DataFrame.unionByName, count_dfs)
        .groupBy("role")
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            F.try_divide(positives, positives + negatives).alias("positive_rate"),
            F.try_divide(negatives, positives).alias("balancing_weight"),
        )
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_col: str = "role"
) -> DataFrame:
    """Compute each numeric column's row count, non-null count, min and max per group in one pass."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count(name).alias("non_null"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    return (
        df.groupBy(group_col)
        .agg(F.array(*profiles).alias("all"))
        .select(group_col, F.inline("all"))
    )


def vocabulary_sizes(
    clicks: DataFrame, columns: Sequence[str], aggregates: Sequence[GroupAggregate] = ()
) -> DataFrame:
    """Compute the vocabulary size (maximum value plus one) and distinct count of each input.

    Group aggregates are read from their aggregated tables without being joined back to the clicks.
    """
    sources = [(clicks, list(columns))]
    for group in group_by_keys(aggregates).values():
        sources.append(
            (aggregate_groups(clicks, group), [aggregate.name for aggregate in group])
        )
    all_inputs_df = clicks.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([name for _, names in sources for name in names])).alias(
            "input_name"
        ),
        F.lit(None).cast("bigint").alias("value"),
    )
    unpivoted_dfs = (
        df.unpivot([], names, "input_name", "value") for df, names in sources
    )
    return (
        reduce(DataFrame.unionByName, unpivoted_dfs, all_inputs_df)
        .groupBy("input_name")
        .agg(
            (F.max("value") + 1).alias("vocabulary_size"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )


def estimate_distinct(*columns: str) -> Column:
    """Return a fixed-memory approximate distinct count, ignoring combinations with any null."""
    key_hash = F.when(all_not_null(columns), F.xxhash64(*columns))
    return F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, SKETCH_BITS))


def fingerprint(df: DataFrame) -> str:
    """Return a row count and checksum string that is independent of row order and file layout."""
    row_count, digest = df.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))
    ).first()
    return f"{row_count} rows, digest {digest}"
