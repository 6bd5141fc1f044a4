from contextlib import suppress
from pathlib import Path
from unittest.mock import Mock

import pytest

from clickodds.operators.feature_sets import IP_APP_OS_COUNT
from clickodds.plans.group_statistics import (
    RunningGroupStats,
    StoredGroupStats,
    require_unique_keys,
)
from clickodds.plans.store_upkeep import (
    apply_reruns,
    inventory,
    store_valid_predictions,
)
from clickodds.schema import to_ddl
from clickodds.session import run_concurrently, create_small_df
from clickodds.sources.batch_tables import AppendTable, KeyedTable
from clickodds.sources.folders import OutputFolder
from clickodds.sources.prediction_store import STORED_PREDICTION_SCHEMA, PredictionStore
from clickodds.sources.scratch import materialize, scratch_folder, scratch_scope
from tests.samples import NAN, labelled_log, prediction_table, random_clicks
from tests.support import physical_plan, read_published, rows


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_dir = Path(scratch_folder(spark).removeprefix("file:"))
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: Path(scratch_folder(spark).removeprefix("file:"))
        )
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark)


def test_interrupted_publish_keeps_previous_version_as_latest(spark, output):
    folder = OutputFolder(spark, output)
    with pytest.raises(FileNotFoundError):
        folder.latest()
    with folder.publish(run="first"):
        pass
    with suppress(InterruptedError), folder.publish(run="stopped"):
        raise InterruptedError
    assert folder.latest().note == {"run": "first"}
    with folder.publish(run="third"):
        pass
    assert [version.note["run"] for version in folder.newest_first()] == [
        "third",
        "first",
    ]


def test_stage_is_rebuilt_only_when_signature_changes_or_is_missing(spark, output):
    built_versions = []
    for signature in ["a", "a", "b", None, None]:
        OutputFolder(spark, output).resume(signature, built_versions.append)
    assert [version.note["signature"] for version in built_versions] == [
        "a",
        "b",
        None,
        None,
    ]


def test_keyed_table_keeps_latest_rows_across_compactions(spark, output, any_size):
    table = KeyedTable(spark, output, ["key"], compact_every=2)
    expected = {}
    for batch_id in range(6):
        changes = {0: batch_id if batch_id < 3 else None, batch_id + 1: batch_id}
        table.upsert(
            create_small_df(spark, list(changes.items()), "key int, value int"),
            batch_id,
        )
        expected |= changes
    table.upsert(create_small_df(spark, [(0, 99)], "key int, value int"), 1)
    assert dict(rows(table.read())) == expected
    lookup_keys_df = create_small_df(spark, [(0,), (1,), (77,)], "key int")
    assert rows(table.read(only=lookup_keys_df)) == [(0, None), (1, 0)]


def test_key_lookup_prunes_buckets_and_shuffles_only_matching_rows(spark, output):
    table = KeyedTable(spark, output, ["id"])
    for batch_id in range(2):
        table.upsert(
            spark.range(5000).selectExpr("id", f"{batch_id} AS value"), batch_id
        )
    matched_df = table.read(only=spark.range(3))
    plan = physical_plan(matched_df)
    assert "In(key_bucket" in plan
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert plan.count("Exchange hashpartitioning") == 1
    assert rows(matched_df) == [(0, 1), (1, 1), (2, 1)]


def test_batch_append_is_idempotent(spark, output):
    table = AppendTable(spark, output)
    for batch_id in [0, 0, 1]:
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(table.read()) == [(0,), (1,)]


def test_storing_predictions_is_idempotent_and_quarantines_invalid_scores(
    spark, output
):
    scores = [
        (1, 1, 0.75),
        (1, 1, 0.75),
        (2, 0, 0.25),
        (3, 0, NAN),
        (4, 0, None),
        (5, 1, 2.0),
    ]
    predictions_df = prediction_table(
        spark, [("m", 1, "holdout", *score) for score in scores]
    )
    store = PredictionStore(spark, output)
    store_valid_predictions(store, predictions_df)
    store_valid_predictions(store, predictions_df)

    assert rows(inventory(store)) == [("m", 1, "holdout", 2, 1, 2, 0.5, 1)]
    assert rows(read_published(spark, output, "metrics")) == [("m", 1, 1, 1, 1.0)]
    reasons = rows(read_published(spark, output, "quarantine"), "id", "reason")
    assert reasons == [(3, "not_a_number"), (4, "no_score"), (5, "out_of_range")]
    assert "+- Filter" not in physical_plan(
        store.read().filter("model = 'm' AND fold = 1")
    )


def build_run_scores(spark, run_no, *click_ids):
    scores = [("m", 1, "test", click_id, None, 0.5, run_no) for click_id in click_ids]
    return create_small_df(spark, scores, to_ddl(STORED_PREDICTION_SCHEMA))


@pytest.mark.parametrize("order", [[1, 2, 2], [2, 1]])
def test_latest_rerun_overwrites_entire_fold_regardless_of_arrival_order(
    spark, output, order
):
    store = PredictionStore(spark, output)
    initial_version = store.write(
        prediction_table(spark, [("m", f, "test", 9, None, 0.1) for f in (1, 2)])
    )
    for run_no in order:
        apply_reruns(store, build_run_scores(spark, run_no, run_no))
    assert rows(store.read(), "fold", "id", "run_no") == [(1, 2, 2), (2, 9, None)]
    assert store.contents()["m", 2, "test"].version.path == initial_version.path


def test_interrupted_overwrite_is_not_visible_to_readers(spark, output):
    store = PredictionStore(spark, output)
    apply_reruns(store, build_run_scores(spark, 1, 7))
    with suppress(InterruptedError), store.writing(build_run_scores(spark, 2, 8)):
        raise InterruptedError
    assert rows(store.read(), "id") == [(7,)]
    assert apply_reruns(store, build_run_scores(spark, 2, 8)) == [("m", 1, "test")]
    assert rows(store.read(), "id") == [(8,)]


def test_batches_are_applied_exactly_once_in_any_order_across_restarts(spark, tmp_path):
    logs = {
        name: labelled_log(spark, random_clicks(80, ord(name), odd=True))
        for name in "ab"
    }

    def apply_batches(state_dir, batch_names):
        for name in batch_names:
            statistics = RunningGroupStats(
                spark, str(tmp_path / state_dir), ["ip", "os"]
            )
            statistics.apply(name, logs[name])
        return rows(statistics.read())

    logs["c"] = logs["a"].union(logs["b"])
    assert apply_batches("repeated", "bbab") == apply_batches("at_once", "c")


def test_stored_statistics_can_be_loaded_by_a_later_job(spark, output):
    log_df = labelled_log(spark, random_clicks(80, seed=1, odd=True))
    saved_stats = StoredGroupStats.save(log_df, [IP_APP_OS_COUNT], output)
    assert rows(StoredGroupStats.load(spark, output).attach_to(log_df)) == rows(
        saved_stats.attach_to(log_df)
    )
    with pytest.raises(ValueError, match="more than once"):
        require_unique_keys(log_df, ["ip"])
