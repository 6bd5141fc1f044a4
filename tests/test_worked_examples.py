"""Test reports against hand-computed results on small tables."""

from math import log

import pytest
from clickodds.operators.features import Count
from clickodds.operators.metrics import loss_and_accuracy
from clickodds.operators.predictions import check_alignment
from clickodds.operators.profiling import profile_columns, vocabulary_sizes
from clickodds.session import create_small_df
from tests.samples import NAN, prediction_table
from tests.support import rows


def test_alignment_check_counts_each_error_type(spark):
    valid_rows = [("baseline", 1, "holdout", key, key % 2, 0.5) for key in (1, 2, 3, 4)]
    entries = [(1, 1, 0.5), (1, 1, 0.5), (1, 1, 0.5), (2, 1, 0.5), (3, 1, NAN)]
    misaligned_rows = [("m", 1, "holdout", *entry) for entry in entries]
    assert rows(
        check_alignment(prediction_table(spark, valid_rows + misaligned_rows))
    ) == [
        ("holdout", "baseline", 1, 4, 0, 0, 0, 0, True),
        ("holdout", "m", 1, 5, 2, 1, 1, 1, False),
    ]


def test_loss_weights_positives_and_score_at_threshold_is_negative(spark):
    scores = [("m", 1, 0.5), ("m", 0, 0.5), ("m", 0, 0.75), ("m", 1, 0.0)]
    scores_df = create_small_df(spark, scores, "model string, label int, pred double")
    unweighted_loss = (log(2) + log(2) + log(4) + log(1e10)) / 4
    weighted_loss = (3 * log(2) + log(2) + log(4) + 3 * log(1e10)) / 8
    assert rows(loss_and_accuracy(scores_df, ["model"], positive_weight=3)) == [
        ("m", 4, pytest.approx(unweighted_loss), pytest.approx(weighted_loss), 0.25)
    ]


@pytest.fixture
def clicks(spark):
    records = [*(("train", 1, app, None) for app in (7, 0, 7)), ("test", 2, 3, 5)]
    return create_small_df(
        spark, records, "role string, ip bigint, app bigint, os bigint"
    )


def test_vocabulary_size_is_max_value_plus_one(clicks):
    sizes_df = vocabulary_sizes(clicks, ["app", "os"], [Count("of_ip", ("ip",))])
    assert rows(sizes_df) == [("app", 8, 3), ("of_ip", 4, 2), ("os", 6, 1)]


def test_profile_counts_non_null_values_by_role(clicks):
    assert rows(profile_columns(clicks, ["app", "os"])) == [
        ("test", "app", 1, 1, 3, 3),
        ("test", "os", 1, 1, 5, 5),
        ("train", "app", 3, 3, 0, 7),
        ("train", "os", 3, 0, None, None),
    ]
