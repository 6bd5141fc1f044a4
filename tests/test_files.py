import gzip
from pathlib import Path

import pytest

from clickodds.plans import ingestion
from clickodds.schema import LABELLED_CLICK_SCHEMA, MissingColumnsError
from clickodds.session import create_small_df
from clickodds.sources.csv_tables import (
    read_numbered_csv,
    write_ordered_csv,
    write_submission,
)
from clickodds.sources.folders import OutputFolder
from clickodds.sources.tables import read_log, read_predictions
from tests.samples import (
    CLICK_FILES,
    SCORE_FILES,
    labelled_log,
    random_clicks,
    write_files,
)
from tests.support import read_published, rows, settings

SMALL_PARTITIONS_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def test_ingestion_accounts_for_every_line_and_is_idempotent(spark, tmp_path, output):
    input_dir = write_files(tmp_path / "raw", CLICK_FILES)
    ingestion.ingest_labelled(spark, input_dir, output)
    accepted_df = ingestion.ingest_labelled(spark, input_dir, output)

    assert rows(accepted_df, "file_path", "line_no", "ip", "app") == [
        ("drop_1/labelled.csv", 2, 1, 2),
        ("drop_1/labelled.csv", 3, 1, 2),
        ("drop_1/labelled.csv", 4, 4_294_967_295, 7),
        ("drop_2/both.csv", 2, 1, 2),
    ]
    assert rows(
        read_published(spark, output, "lines").groupBy("status", "reason").count()
    ) == [
        ("accepted", None, 4),
        ("quarantined", "bad_id", 8),
        ("quarantined", "bad_label", 2),
        ("quarantined", "bad_time", 5),
        ("quarantined", "field_count", 2),
    ]
    assert rows(
        read_published(spark, output, "skipped_files"), "file_path", "reason"
    ) == [
        ("drop_1/a+b 100%/shuffled.csv", "header lacks is_attributed"),
        ("drop_2/misspelt.csv", "header lacks ip"),
    ]
    log_df = read_log(
        spark, OutputFolder(spark, output).latest() / "lines/status=accepted"
    )
    assert rows(log_df, "row_id", "line_no") == [(0, 2), (1, 3), (2, 4), (3, 2)]


def test_choices_without_files_are_reported(spark, tmp_path, output):
    choices = [("forest", "simple_ave"), ("forest_2", "exponential_ave")]
    averages_df = ingestion.ingest_chosen_averages(
        spark,
        write_files(tmp_path / "raw", SCORE_FILES),
        create_small_df(spark, choices, "model string, folder string"),
        output,
    )
    assert rows(averages_df.select("file_path", "named_auc").distinct()) == [
        ("run/simple_ave/forest_oof_0.91.csv", 0.91),
        ("run/simple_ave/forest_test.csv", None),
    ]
    assert rows(read_published(spark, output, "unmet_choices")) == [
        ("forest_2", "exponential_ave")
    ]


def test_keyless_holdout_scores_are_identified_by_position(spark, tmp_path, output):
    files = {
        "run/output/m/fold_1/oof_pred.csv": [
            "is_attributed,pred",
            "0.0,junk",
            "1.0,0.5",
        ],
        "run/output/m/fold_1/test_pred.csv": ["click_id,pred", "12.0,1e-1"],
    }
    ingestion.ingest_fold_predictions(
        spark, write_files(tmp_path / "raw", files), output
    )
    accepted_path = OutputFolder(spark, output).latest() / "lines/status=accepted"
    assert rows(read_predictions(spark, accepted_path)) == [
        ("m", 1, "holdout", 1, 1, 0.5),
        ("m", 1, "test", 12, None, 0.1),
    ]


@pytest.mark.parametrize("files", [1, 12])
def test_keyless_csv_round_trip_preserves_row_order(spark, output, files):
    clicks = sorted(random_clicks(300, seed=1, odd=True))
    write_ordered_csv(
        labelled_log(spark, clicks).repartition(4), output, "row_id", files
    )
    with settings(spark, SMALL_PARTITIONS_CONFIG):
        numbered_df = read_numbered_csv(
            spark, output, LABELLED_CLICK_SCHEMA, "position"
        )
    assert rows(numbered_df) == [
        (position, *click[1:]) for position, click in enumerate(clicks)
    ]


def test_csv_logs_are_read_by_column_name(spark, tmp_path):
    header = "is_attributed,note,click_time,channel,os,device,app,ip"
    input_dir = write_files(
        tmp_path / "a", {"log.csv": [header, "1,x,2024-01-01 00:00:00,5,4,3,2,1"]}
    )
    log_df = read_log(spark, input_dir)
    assert rows(log_df, "row_id", "ip", "app", "device", "os", "channel") == [
        (0, 1, 2, 3, 4, 5)
    ]

    input_dir = write_files(tmp_path / "b", {"log.csv": ["click_id,ip", "1,2"]})
    with pytest.raises(MissingColumnsError):
        read_log(spark, input_dir)


def test_submission_is_sorted_with_header_and_full_precision(spark, output):
    scores = [(3_000_000_001.0, 0.1 + 0.2), (2.0, 1.0)]
    write_submission(
        create_small_df(spark, scores, "click_id double, is_attributed double"), output
    )
    (csv_path,) = Path(output).glob("*.csv")
    assert (
        csv_path.read_text()
        == "click_id,is_attributed\n2,1.0\n3000000001,0.30000000000000004\n"
    )


def test_every_input_file_is_loaded_or_reported_as_skipped(spark, tmp_path, output):
    content = "\n".join(CLICK_FILES["drop_1/labelled.csv"][:2]).encode()
    files = {"a.csv": content, "b.csv.gz": gzip.compress(content), "c.CSV": content}
    (tmp_path / "raw").mkdir()
    for name, data in (files | {"d 1%.txt": content, "e.csv": b""}).items():
        (tmp_path / "raw" / name).write_bytes(data)
    loaded_df = ingestion.ingest_labelled(spark, str(tmp_path / "raw"), output)
    assert rows(loaded_df, "file_path") == [(name,) for name in files]
    assert rows(
        read_published(spark, output, "skipped_files"), "file_path", "reason"
    ) == [
        ("d 1%.txt", "empty or no CSV file"),
        ("e.csv", "empty or no CSV file"),
    ]


def test_fold_predictions_are_isolated_by_run(spark, tmp_path, output):
    files = {
        f"run_{run}/output/m/fold_1/oof_pred.csv": ["is_attributed,pred", f"1,0.{run}"]
        for run in (1, 2)
    }
    input_dir = write_files(tmp_path / "runs", files | {"run_1/notes.csv": ["a", "b"]})
    ingestion.ingest_fold_predictions(spark, input_dir, output)
    assert rows(read_published(spark, output, "skipped_files"), "file_path") == [
        ("run_1/notes.csv",)
    ]

    accepted_path = f"{output}/latest/lines/status=accepted"
    assert rows(read_predictions(spark, accepted_path, "run_2"), "id", "pred") == [
        (0, 0.2)
    ]
    with pytest.raises(ValueError, match="several runs"):
        read_predictions(spark, accepted_path)
    with pytest.raises(ValueError, match="no run run_3"):
        read_predictions(spark, accepted_path, "run_3")
