import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clickodds.operators.ordering import SLICE_COLUMN, TableOrder
from clickodds.session import create_small_df
from clickodds.sources.scratch import materialize
from tests.support import physical_plan, rows, settings


@pytest.fixture(scope="module", params=[0, 1, 40, 3000])
def ordered(request, spark):
    """Return sorted records and their TableOrder, with keys in dense, widely spaced clusters."""
    rng = random.Random(1)
    records = [
        (
            rng.choice(["", "a", "a", "é"]),
            rng.choice([-(2**62), 0, 2**62]) + n,
            rng.randrange(9),
        )
        for n in range(request.param)
    ]
    df = create_small_df(
        spark, records, "part string, id bigint, amount bigint"
    ).repartition(5)
    return sorted(records), TableOrder(df, ["part", "id"])


def test_positions_are_consecutive_and_ordered(ordered):
    records, order = ordered
    assert rows(order.numbered("position")) == [
        (*record, n) for n, record in enumerate(records)
    ]


def test_running_totals_accumulate_across_slices(ordered):
    records, order = ordered
    totals = accumulate((record[2] for record in records), initial=0)
    expected = [(*record, total) for record, total in zip(records, totals)]
    assert rows(order.with_total_before("amount", "before")) == expected


def test_with_previous_adds_lagged_value(ordered):
    records, order = ordered
    previous_ids = [None, *(record[1] for record in records)]
    expected = [
        (*record, previous_id) for record, previous_id in zip(records, previous_ids)
    ]
    assert rows(order.with_previous(order.table, "id", "previous")) == expected


@pytest.mark.parametrize(("start", "stop"), [(0, 0), (0, 20), (19, 21), (1234, 9999)])
def test_selects_rows_by_position_range(ordered, start, stop):
    records, order = ordered
    expected = [(*record, n) for n, record in enumerate(records)][start:stop]
    assert rows(order.between(start, stop, "position")) == expected
    assert rows(order.table.filter(order.among_first(stop))) == records[:stop]


def test_slices_are_balanced_when_leading_sort_key_is_skewed(spark):
    df = spark.range(60_000).withColumn(
        "time", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    slice_sizes_df = (
        TableOrder(df, ["time", "id"]).sliced(df).groupBy(SLICE_COLUMN).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 12


def test_position_range_uses_predicate_pushdown(spark):
    df = materialize(spark.range(9000).toDF("row_id"))
    range_df = TableOrder(df, ["row_id"]).between(4000, 4003, "position")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pushed_filters = physical_plan(range_df).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(row_id" in pushed_filters
        and "LessThanOrEqual(row_id" in pushed_filters
    )
    assert rows(range_df) == [(position, position) for position in range(4000, 4003)]
