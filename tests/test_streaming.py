import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from clickodds.schema import LABELLED_LOG_SCHEMA, to_ddl
from clickodds.session import create_small_df
from clickodds.sources.batch_tables import AppendTable, BatchTable, KeyedTable
from clickodds.streaming.aggregates import (
    FoldAverages,
    HourlyIpCounts,
    IpDistinctCounts,
)
from clickodds.streaming.click_log import DatedClickLog
from clickodds.streaming.sequences import ClickHistory, NextClicks
from tests.samples import NAN, labelled_log, random_clicks
from tests.support import physical_plan, rows, settings, shuffle_meter

CLICKS = sorted(random_clicks(300, seed=1, odd=True))


def ingest_records(job, records):
    input_dir = f"{job.output}/inbox"
    create_small_df(job.spark, records, to_ddl(job.input_types)).write.mode(
        "append"
    ).parquet(input_dir)
    job.catch_up(job.watch(input_dir))


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (HourlyIpCounts, True),
        (IpDistinctCounts, False),
        (ClickHistory, False),
        (NextClicks, False),
        (NextClicks, True),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, tmp_path, monkeypatch, job, stored
):
    """Fail the job just before or just after it writes a batch, before Spark commits that batch."""
    original_write = BatchTable._write
    output_dir = str(tmp_path / "stopped")

    def failing_write(table, *args, **metadata):
        is_result_table = table.folder.root.endswith("/table")
        if stored or not is_result_table:
            original_write(table, *args, **metadata)
        if is_result_table:
            raise InterruptedError

    ingest_records(job(spark, output_dir), CLICKS[:100])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "_write", failing_write)
        ingest_records(job(spark, output_dir), CLICKS[100:120])
    resumed_job = job(spark, output_dir)
    ingest_records(resumed_job, CLICKS[120:])

    single_batch_job = job(spark, str(tmp_path / "at_once"))
    ingest_records(single_batch_job, CLICKS)
    assert rows(resumed_job.result()) == rows(single_batch_job.result())


def test_late_records_are_quarantined_without_affecting_click_gaps(spark, tmp_path):
    late_data_job, in_order_job = (
        NextClicks(spark, str(tmp_path / name)) for name in "ab"
    )
    for records in (CLICKS[100:200], CLICKS[:100] + CLICKS[200:]):
        ingest_records(late_data_job, records)
    ingest_records(in_order_job, CLICKS[100:])
    assert rows(late_data_job.result()) == rows(in_order_job.result())
    assert rows(late_data_job.late.read(), *LABELLED_LOG_SCHEMA) == CLICKS[:100]


def test_batch_shuffle_size_does_not_grow_with_history(spark, tmp_path):
    def make_clicks(ids):
        return [(i, i, *CLICKS[0][2:3], 1, 1, *CLICKS[0][5:]) for i in ids]

    def measure_batch_shuffle(history_size):
        job = NextClicks(spark, str(tmp_path / str(history_size)))
        ingest_records(job, make_clicks(range(history_size // 2)))
        ingest_records(job, make_clicks(range(history_size // 2, history_size)))
        with shuffle_meter(spark) as shuffle_writes:
            ingest_records(job, make_clicks(range(10**6, 10**6 + 100)))
        return sum(shuffle_writes)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < measure_batch_shuffle(40_000) < 1.2 * measure_batch_shuffle(200)


@pytest.mark.parametrize("job", [ClickHistory, NextClicks])
def test_batch_combines_with_history_in_one_shuffle_without_broadcast(
    spark, output, monkeypatch, job
):
    plans, original_append = [], AppendTable.append

    def append_spy(table, df, batch, **metadata):
        plans.append(physical_plan(df))
        original_append(table, df, batch, **metadata)

    monkeypatch.setattr(AppendTable, "append", append_spy)
    conf = {
        "spark.clickodds.broadcastBytes": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        ingest_records(job(spark, output), CLICKS)
    assert [len(re.findall(r"\bExchange ", plan)) for plan in plans] == [1]


def test_backlog_is_processed_in_micro_batches_with_on_disk_state(spark, output):
    job = HourlyIpCounts(spark, output)
    input_dir = f"{output}/inbox"
    labelled_log(spark, CLICKS).repartition(2).write.parquet(input_dir)
    job.catch_up(job.watch(input_dir, batch_bytes=1))
    assert job.table.last_note()["batch"] == 1
    assert job.result().agg({"qty": "sum"}).first()[0] == len(CLICKS)
    assert any(Path(output).glob("progress/table/state/0/*/*.changelog"))


def test_replayed_batch_does_not_duplicate_log_records(spark, output):
    job = DatedClickLog(spark, output)
    ingest_records(job, CLICKS[150:])
    for commit_file in Path(output).glob("progress/*/commits/*"):
        commit_file.unlink()
    ingest_records(job, CLICKS[:150])
    assert rows(job.result(), *LABELLED_LOG_SCHEMA) == CLICKS
    assert (Path(output) / "log/click_date=2023-12-30").is_dir()


def test_scores_are_deduplicated_across_batches(spark, output):
    job = FoldAverages(spark, output)
    ingest_records(job, [(1, "m", 1, 0.9), (1, "m", 1, 0.9), (2, "m", 1, NAN)])
    assert rows(job.result(), "click_id", "folds", "mean_pred") == [(1, 1, 0.9)]
    ingest_records(job, [(1, "m", 1, 0.9), (1, "m", 2, 0.6)])
    assert rows(job.result()) == [("m", 1, 2, 0.75, pytest.approx(0.786061))]


def test_large_batch_and_history_are_each_shuffled_once(spark, tmp_path, monkeypatch):
    plans, original_upsert = [], KeyedTable.upsert

    def upsert_spy(table, changes, batch):
        plans.append(physical_plan(changes))
        original_upsert(table, changes, batch)

    single_batch_job, multi_batch_job = (
        NextClicks(spark, str(tmp_path / name)) for name in "ab"
    )
    ingest_records(single_batch_job, CLICKS)
    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    conf = {
        "spark.clickodds.broadcastBytes": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        for start in (0, 100, 200):
            ingest_records(multi_batch_job, CLICKS[start : start + 100])
    assert len(re.findall(r"\bExchange ", plans[-1])) == 2
    assert rows(multi_batch_job.result()) == rows(single_batch_job.result())
