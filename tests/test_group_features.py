import re
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickodds.operators.feature_sets import (
    BASIC,
    EXTENDED,
    GAPS,
    NEXT_CLICK,
    FeatureSet,
    build_feature_table,
)
from clickodds.operators.feature_specs import SPEC_SCHEMA
from clickodds.operators.features import (
    Count,
    DistinctCount,
    Mean,
    NextGap,
    PreviousGap,
    RunningCount,
    Skewness,
    Variance,
)
from clickodds.operators.group_features import add_features
from clickodds.operators.roles import ClickLogs
from clickodds.plans.featurizing import export_features, featurize_by_specs
from clickodds.schema import MissingColumnsError, to_ddl
from clickodds.session import create_small_df
from clickodds.sources.folders import OutputFolder
from tests.samples import click_logs, labelled_log, random_clicks
from tests.support import physical_plan, read_published, rows

# Rows 1 and 3 are 27 hours apart, row 4 is the only row in its group, and row 5 arrives late.
SIX_CLICKS = [
    (0, 1, 10, 1, 5, 100, datetime(2017, 11, 6, 1, 0, 0), 0),
    (1, 1, 10, 1, 5, 100, datetime(2017, 11, 6, 1, 0, 30), 0),
    (2, 2, 10, 1, 5, 200, datetime(2017, 11, 6, 2, 0, 0), 0),
    (3, 1, 10, 1, 5, 101, datetime(2017, 11, 7, 4, 0, 30), 1),
    (4, 1, 11, 1, 6, 100, datetime(2017, 11, 7, 10, 0, 0), 0),
    (5, 2, 10, 1, 5, 200, datetime(2017, 11, 6, 1, 59, 50), 0),
]


def test_features_match_hand_computed_values(spark, any_size):
    features = (
        Count("size", ("ip", "app")),
        DistinctCount("channels", ("ip",), "channel"),
        Variance("spread", ("ip", "app", "os"), "hour"),
        Skewness("skew", ("ip", "app", "os"), "hour"),
        RunningCount("earlier", ("ip",)),
        NextGap("to_next", ("ip", "app", "device", "os"), wrap_day=True),
        PreviousGap("since_last", ("ip", "os"), wrap_day=True),
        NEXT_CLICK,
    )
    feature_set = FeatureSet(
        "by_hand", ("row_id",), features, {"shifted": "nextclick"}, ("row_id",)
    )
    features_df = feature_set.add_to(labelled_log(spark, SIX_CLICKS))
    assert rows(features_df, *feature_set.predictors) == [
        (0, 3, 2, 3.0, 1.732050808, 0, 30, None, 30, None),
        (1, 3, 2, 3.0, 1.732050808, 1, 10800, 30, 97200, 30),
        (2, 2, 1, 0.5, None, 0, 86390, None, -10, 97200),
        (3, 3, 2, 3.0, 1.732050808, 2, None, 10800, 1489972770, -10),
        (4, 1, 2, None, None, 3, None, None, 1489951200, 1489972770),
        (5, 2, 1, 0.5, None, 1, None, 86390, 1490066410, 1489951200),
    ]


@pytest.mark.parametrize(
    "keys", [("ip", "os"), ("app", "os")], ids=["within_ips", "across_ips"]
)
def test_all_feature_types_match_pandas(spark, any_size, keys):
    log_df = labelled_log(spark, random_clicks(900, seed=5, odd=True))
    actual_df = build_feature_table(
        log_df,
        Count("known", keys, "device"),
        DistinctCount("kinds", keys, "device"),
        Mean("mean", keys, "device"),
        Variance("spread", keys, "hour"),
        Skewness("lean", keys, "channel"),
        RunningCount("earlier", keys),
        RunningCount("sooner", keys, first_by=("click_time",)),
        NextGap("to_next", keys),
        PreviousGap("since_last", keys),
    )

    clicks = log_df.toPandas().set_index("row_id").sort_index()
    clicks["hour"] = clicks["click_time"].dt.hour
    clicks["seconds"] = (clicks["click_time"] - pd.Timestamp(0)) // pd.Timedelta(
        seconds=1
    )
    groups = clicks.groupby(list(keys))
    expected = {
        "known": groups["device"].transform("count"),
        "kinds": groups["device"].transform("nunique"),
        "mean": groups["device"].transform("mean"),
        "spread": groups["hour"].transform("var"),
        "lean": groups["channel"].transform("skew"),
        "earlier": groups.cumcount(),
        "sooner": clicks.sort_values("click_time", kind="stable")
        .groupby(list(keys))
        .cumcount(),
        "to_next": -groups["seconds"].diff(-1),
        "since_last": groups["seconds"].diff(),
    }
    pd.testing.assert_frame_equal(
        actual_df.toPandas().set_index("row_id").sort_index(),
        pd.DataFrame(expected),
        check_dtype=False,
        rtol=1e-12,
    )


def test_constant_group_has_zero_variance_and_skewness_across_partitions(spark):
    """Rounding error from merging per-task running means must not affect the result."""
    app = F.pmod(F.hash("row_id"), F.lit(200))
    clicks_df = (
        spark.range(0, 40_000, 1, 7)
        .toDF("row_id")
        .withColumns({"app": app, "os": app % 23})
    )
    moments = [Variance("spread", ("app",), "os"), Skewness("lean", ("app",), "os")]
    features_df = add_features(clicks_df, moments, ["row_id"])
    assert rows(features_df.select("spread", "lean").distinct()) == [(0.0, 0.0)]


@pytest.mark.parametrize("feature_set", [BASIC, EXTENDED, GAPS], ids=lambda fs: fs.name)
def test_feature_set_uses_one_shuffle_plus_one_per_shift(spark, feature_set):
    plan = physical_plan(feature_set.add_to(click_logs(spark).pooled()))
    assert len(re.findall(r"\bExchange ", plan)) == 1 + len(feature_set.shifts)
    assert "SinglePartition" not in plan
    assert "Python" not in plan


def test_clicks_with_unknown_device_or_os_are_quarantined(spark, output):
    logs = click_logs(spark)
    features_df = export_features(logs, BASIC, output)
    quarantine_df = read_published(spark, f"{output}/quarantine", "clicks")
    assert rows(quarantine_df.select("reason").distinct()) == [
        ("unknown_device",),
        ("unknown_os",),
    ]
    output_keys = rows(features_df, "role", "id") + rows(quarantine_df, "role", "id")
    assert sorted(output_keys) == rows(logs.pooled(), "role", "id")


def test_log_missing_required_column_is_rejected(spark):
    logs = click_logs(spark)
    with pytest.raises(
        MissingColumnsError, match="holdout log lacks required columns: click_time"
    ):
        ClickLogs(logs.train, logs.holdout.drop("click_time"), logs.test).stacked()


def test_skipped_specs_are_reported_when_all_are_invalid(spark, output):
    specs = [
        ("a", [], "os", 0),
        ("b", ["isp"], "os", 0),
        ("c", ["ip"], None, 5),
        ("d", ["ip"], "os", 6),
    ]
    log_df = labelled_log(spark, SIX_CLICKS)
    features_df = featurize_by_specs(
        log_df, create_small_df(spark, specs, to_ddl(SPEC_SCHEMA)), output
    )
    assert features_df.columns == ["row_id", "feature_name", "feature_value"]
    assert features_df.isEmpty()
    assert OutputFolder(spark, f"{output}/specs").latest().note["skipped"] == {
        "a": "no group columns",
        "b": "unknown group column 'isp'",
        "c": "unknown value column None",
        "d": "unknown aggregate code 6",
    }
