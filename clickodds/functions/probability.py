"""Arithmetic on predicted probabilities. Nulls propagate unless stated otherwise."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

CLIP_EPSILON = 1e-10
DECISION_THRESHOLD = 0.5
# Computed scores are compared at 12 decimals, so that floating-point noise cannot break a tie.
FIXED_POINT_SCALE = 1e12


def is_usable(score: Column) -> Column:
    """Return true for a score in [0, 1] and false otherwise, including for null and NaN."""
    return score.isNotNull() & score.between(0.0, 1.0)


def valid_score_or_null(score: Column) -> Column:
    return F.when(is_usable(score), score)


def clip(score: Column, eps: float = CLIP_EPSILON) -> Column:
    """Clip the score to [eps, 1 - eps] to keep logarithms finite."""
    return F.when(score < eps, eps).when(score > 1 - eps, 1 - eps).otherwise(score)


def logit(score: Column) -> Column:
    """Return the log-odds of the clipped score."""
    clipped = clip(score)
    return F.log(clipped / (1 - clipped))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def ticks(score: Column) -> Column:
    """Convert the score to a fixed-point integer in units of 1e-12."""
    return F.floor(score * FIXED_POINT_SCALE + 0.5)


def decision(score: Column, cut: float = DECISION_THRESHOLD) -> Column:
    """Return true where the score is strictly above the threshold ``cut``."""
    return score > cut


def log_loss(label: Column, score: Column) -> Column:
    """Return the per-row binary cross-entropy of the clipped score."""
    clipped = clip(score)
    return -F.log(F.when(label == 1, clipped).when(label == 0, 1 - clipped))


def class_weight(label: Column, positive_weight: float) -> Column:
    """Return ``positive_weight`` for a positive label (an install) and 1 for a negative label."""
    return F.when(label == 1, float(positive_weight)).when(label == 0, 1.0)


def weighted_sum(scores: Sequence[Column], weights: Sequence[float | Column]) -> Column:
    """Sum the weighted scores from left to right, without normalizing the weights."""
    return reduce(operator.add, (s * w for s, w in zip(scores, weights, strict=True)))


def weighted_average(scores: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return ``weighted_sum`` for weights that sum to 1, capped at 1 in case of rounding error."""
    total = weighted_sum(scores, weights)
    return F.when(total > 1.0, 1.0).otherwise(total)


def weighted_logit_sum(scores: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the sigmoid of the weighted sum of the scores' log-odds."""
    return sigmoid(weighted_sum([logit(score) for score in scores], weights))


def confidence_merge(
    first: Column, second: Column, first_weight: float = 0.96
) -> Column:
    """Return the more confident score if both predict the same class, else their weighted mean."""
    low = F.least(first, second)
    high = F.greatest(first, second)
    return (
        F.when((first > DECISION_THRESHOLD) & (second > DECISION_THRESHOLD), high)
        .when((first < DECISION_THRESHOLD) & (second < DECISION_THRESHOLD), low)
        .otherwise(second + first_weight * (first - second))
    )
