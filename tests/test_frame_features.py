"""Tests for frame-based group features, used for large logs with many groupings."""

import pyarrow as pa
import pytest

from clickodds.operators.feature_sets import EXTENDED, GAPS, build_feature_table
from clickodds.operators.features import Count, Mean, NextGap, Variance
from clickodds.operators.group_features import _rebatch_by_key
from tests.samples import labelled_log, random_clicks
from tests.support import assert_same_table, physical_plan, settings

NULLABLE_COLUMN_FEATURES = (
    Count("known", ("ip", "os"), "device"),
    Mean("mean", ("ip", "app", "channel"), "device"),
    Variance("spread", ("ip", "app", "channel"), "os"),
    NextGap("step", ("ip", "app"), "os"),
)
FORCE_DISTRIBUTED_CONFIG = {
    "spark.clickodds.frameRows": "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
}


@pytest.mark.parametrize(
    "features", [EXTENDED.features, GAPS.features + NULLABLE_COLUMN_FEATURES]
)
def test_frame_features_match_window_features_with_single_sort(spark, features):
    log_df = labelled_log(spark, random_clicks(900, seed=5, odd=True))
    window_features = build_feature_table(log_df, *features).toArrow()
    with settings(spark, FORCE_DISTRIBUTED_CONFIG):
        frame_features_df = build_feature_table(log_df, *features)
        assert physical_plan(frame_features_df).count("Sort [") == 1
        assert_same_table(frame_features_df.toArrow(), window_features)


def test_rebatch_by_key_never_splits_a_group():
    keys = [None] * 13 + [1] * 30 + list(range(2, 40))
    batches = pa.table({"ip": keys}).to_batches(3)
    frames = [frame["ip"].to_pylist() for frame in _rebatch_by_key(batches, "ip")]
    assert sum(frames, []) == keys and len(frames) > 3
    assert sum(len(set(frame)) for frame in frames) == len(set(keys))
