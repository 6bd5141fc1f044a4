from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickodds.functions import numbers, probability, times
from clickodds.session import create_small_df
from tests.samples import NAN
from tests.support import settings


def apply(spark, column_fn, data_type, *values):
    df = create_small_df(spark, list(enumerate(values)), f"turn int, value {data_type}")
    return [
        row[0] for row in df.orderBy("turn").select(column_fn(F.col("value"))).collect()
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_parts_ignore_session_time_zone(spark, zone):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:15.9' AS click_time")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        parts = df.withColumns(times.time_parts()).drop("click_time").first()
        hour_start = df.select(times.truncate_to_hour(F.col("click_time"))).first()[0]
    assert tuple(parts) == (2, 10, 3, 2024, 6, 1_710_037_815)
    assert hour_start == datetime(2024, 3, 10, 2)


def test_gaps_wrap_within_a_day(spark):
    assert apply(spark, times.within_day, "bigint", 97_200, -10, None) == [
        10_800,
        86_390,
        None,
    ]


def test_only_scores_in_the_unit_interval_are_usable(spark):
    usable = apply(
        spark, probability.is_usable, "double", 0.0, -0.0, 1.0, 1.01, -1e-9, NAN, None
    )
    assert usable == [True, True, True, False, False, False, False]


def test_sigmoid_inverts_logit_up_to_clipping(spark):
    def round_trip(score):
        return probability.sigmoid(probability.logit(score))

    *scores, null_result = apply(spark, round_trip, "double", 0.0, 0.3, 1.0, None)
    assert scores == pytest.approx([1e-10, 0.3, 1 - 1e-10], rel=1e-12)
    assert null_result is None


def test_decision_is_positive_only_above_threshold(spark):
    assert apply(spark, probability.decision, "double", 0.5, 0.5000001, None) == [
        False,
        True,
        None,
    ]


def test_tick_quantization_removes_floating_point_error(spark):
    assert (
        apply(spark, probability.ticks, "double", 0.1 + 0.2, 0.3)
        == [300_000_000_000] * 2
    )


def test_confidence_merge(spark):
    pairs = [
        [0.9, 0.6],
        [0.2, 0.4],
        [0.5, 0.8],
        [0.5, 0.1],
        [0.7, 0.3],
        [0.5, 0.5],
        [0.9, None],
    ]
    *merged, null_result = apply(
        spark,
        lambda pair: probability.confidence_merge(pair[0], pair[1]),
        "array<double>",
        *pairs,
    )
    assert merged == pytest.approx([0.9, 0.2, 0.512, 0.484, 0.684, 0.5])
    assert null_result is None


def test_unsigned_integers_wrap_on_overflow(spark):
    assert apply(spark, lambda v: numbers.wrap_unsigned(v, 8), "bigint", 2017, -1) == [
        225,
        255,
    ]
    assert apply(
        spark, lambda v: numbers.wrap_unsigned(v, 16), "bigint", 2**16, 2**40
    ) == [0, 0]
    overflows = apply(
        spark, lambda v: numbers.overflows_unsigned(v, 16), "bigint", 65_535, 65_536
    )
    assert overflows == [False, True]
