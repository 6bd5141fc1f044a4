import pytest
from pyspark.sql import functions as F

from clickodds.operators.skew import (
    join_lookups,
    fits_broadcast,
    build_hot_key_condition,
)
from tests.support import FORCE_SKEW_JOIN_CONFIG, physical_plan, rows, settings


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 100 > 1, F.col("id"))
    return spark.range(num_rows).withColumn("key", key)


def test_only_keys_above_row_threshold_are_hot(spark):
    df = make_skewed_df(spark, 30_000)
    assert build_hot_key_condition(df, ["key"], 30_000) is None
    with settings(spark, {"spark.clickodds.hotKeyRows": "1000"}):
        is_hot = build_hot_key_condition(df, ["key"], 30_000)
    assert rows(df.filter(is_hot).select("key").distinct()) == [(0,)]


def test_broadcast_size_check_accounts_for_string_length(spark):
    with settings(spark, {"spark.clickodds.broadcastBytes": "1000"}):
        assert fits_broadcast(spark.range(10).withColumn("text", F.lit("x")))
        assert not fits_broadcast(spark.range(10).withColumn("text", F.lit("x" * 100)))


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_lookup_join_does_not_drop_or_duplicate_rows(spark, any_size, key_type):
    df = make_skewed_df(spark, 600)
    lookup_df = df.filter("id < 300").groupBy(F.col("key").cast(key_type)).count()
    expected_df = df.join(lookup_df, "key", "left")
    assert rows(join_lookups(df, {("key",): lookup_df}), "id", "count") == rows(
        expected_df, "id", "count"
    )


def test_hot_key_is_split_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark,
):
    df = make_skewed_df(spark, 30_000)
    shuffle_join_config = {
        **FORCE_SKEW_JOIN_CONFIG,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_config):
        joined_df = join_lookups(df, {("key",): df.groupBy("key").count()})
        assert "Broadcast" not in physical_plan(joined_df)
        partition_ids_df = joined_df.select(
            "key", F.spark_partition_id().alias("task")
        ).filter("key = 0")
        assert partition_ids_df.distinct().count() >= 4
