"""Evaluation metrics: ROC AUC, cross-entropy, accuracy and disagreement between models."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickodds.functions.probability import (
    FIXED_POINT_SCALE,
    class_weight,
    decision,
    log_loss,
    logit,
    ticks,
)
from clickodds.operators.profiling import class_count_aggregates
from clickodds.operators.roles import select_role
from clickodds.operators.skew import join_lookups
from clickodds.schema import HOLDOUT, TEST
from clickodds.sources.scratch import materialize

# Histogram bins per unit of log-odds; clipped scores span at most 12,000 bins.
BINS_PER_LOGIT = 256


def roc_auc(
    scores: DataFrame, by: Sequence[str], score: Column | str = "pred"
) -> DataFrame:
    """Compute exact ROC AUC per group, counting ties as half; null if a group lacks a class.

    Returns the ``by`` columns, ``positives``, ``negatives`` and ``auc``. Equal scores are
    aggregated before the shuffle. The distinct scores are range-partitioned, pairs are counted
    within each partition, and cross-partition pairs are derived from the partition totals.
    """
    score_counts = (
        scores.select(*by, "label", score)
        .toDF(*by, "label", "_score")
        .groupBy(*by, "_score")
        .agg(*class_count_aggregates())
        .repartitionByRange(*by, "_score")
        .withColumn("_range", F.spark_partition_id())
    )
    ranges = _merge_ascending(_with_tie_points(score_counts), [*by, "_range"], "_score")
    return auc_from_score_ranges(ranges, by, "_range")


def auc_from_score_ranges(
    ranges: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Compute AUC per group from the class counts and ``points`` of ascending score ranges.

    A pair within a range contributes 2 points if its positive scores higher, and 1 for a tie.
    """
    return _merge_ascending(ranges, by, order_by).select(*by, *_auc_columns())


def approx_roc_auc(
    scores: DataFrame, by: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Estimate ROC AUC of the ``pred`` probabilities per group, with error at most ``tolerance``.

    Scores are binned by log-odds, so the shuffle size does not grow with the row count. Only pairs
    of distinct scores in the same bin can be misranked, which bounds the error. The rare group
    whose bound exceeds the tolerance falls back to the exact computation.
    """
    bins = scores.groupBy(
        *by, F.floor(logit(F.col("pred")) * BINS_PER_LOGIT).alias("_bin")
    ).agg(*class_count_aggregates(), (F.min("pred") < F.max("pred")).alias("mixed"))
    ambiguous_pairs = F.sum(F.when(F.col("mixed"), _pair_count())).alias("doubtful")
    error_bound = F.try_divide(
        F.col("doubtful").cast("double"), 2 * _pair_count().cast("double")
    )
    estimates = materialize(
        _merge_ascending(_with_tie_points(bins), by, "_bin", ambiguous_pairs).select(
            *by,
            *_auc_columns(),
            F.coalesce(error_bound > tolerance, F.lit(False)).alias("coarse"),
        )
    )
    accepted = estimates.filter(~F.col("coarse")).drop("coarse")
    fallback_groups = estimates.filter("coarse").select(*by, "coarse")
    if fallback_groups.isEmpty():
        return accepted
    return accepted.unionByName(
        roc_auc(join_lookups(scores, {tuple(by): fallback_groups}).filter("coarse"), by)
    )


def loss_and_accuracy(
    scores: DataFrame, by: Sequence[str], positive_weight: float
) -> DataFrame:
    """Compute row count, mean and class-weighted log loss, and unweighted accuracy per group."""
    label, pred = F.col("label"), F.col("pred")
    loss = log_loss(label, pred)
    weight = class_weight(label, positive_weight)
    return scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(loss).alias("log_loss"),
        (F.sum(weight * loss) / F.sum(weight)).alias("weighted_log_loss"),
        F.avg((decision(pred) == (label == 1)).cast("double")).alias("accuracy"),
    )


def pairwise_disagreement(scores: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Count the clicks both models score and those they disagree on, per role and ordered pair.

    ``scores`` has one row per click, and ``columns`` maps each model to its score column.
    """
    predictions = scores.withColumns(
        {
            name: decision(ticks(F.col(name)) / FIXED_POINT_SCALE)
            for name in columns.values()
        }
    )
    pairs = [
        F.struct(
            F.lit(model_a).alias("model_a"),
            F.lit(model_b).alias("model_b"),
            F.count(F.col(columns[model_a]) != F.col(columns[model_b])).alias(
                "compared"
            ),
            F.count_if(F.col(columns[model_a]) != F.col(columns[model_b])).alias(
                "disagreements"
            ),
        )
        for model_a, model_b in product(columns, repeat=2)
    ]
    per_role = (
        select_role(predictions, role)
        .agg(F.array(*pairs).alias("pairs"))
        .select(F.lit(role).alias("role"), F.inline("pairs"))
        for role in (HOLDOUT, TEST)
    )
    return reduce(DataFrame.unionByName, per_role)


def _pair_count() -> Column:
    """Return the number of positive-negative pairs, as a decimal to avoid 64-bit overflow."""
    return F.col("positives").cast("decimal(19, 0)") * F.col("negatives")


def _with_tie_points(counts: DataFrame) -> DataFrame:
    """Add a ``points`` column that treats every pair within a row as a tie."""
    return counts.withColumn("points", _pair_count())


def _merge_ascending(
    df: DataFrame, by: Sequence[str], order_by: str, *aggs: Column
) -> DataFrame:
    """Merge ascending score ranges, ranking each positive above all negatives in earlier ranges."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    concordant_pairs = F.col("positives").cast("decimal(19, 0)") * F.col("_below")
    return (
        df.withColumn("_below", F.sum("negatives").over(window) - F.col("negatives"))
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.sum(F.col("points") + 2 * concordant_pairs).alias("points"),
            *aggs,
        )
    )


def _auc_columns() -> tuple[Column, ...]:
    auc = F.try_divide(F.col("points").cast("double"), 2 * _pair_count().cast("double"))
    return F.col("positives"), F.col("negatives"), auc.alias("auc")
