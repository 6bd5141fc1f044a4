"""Tests for exporting score files and blending them into submissions."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from clickodds.plans.average_files import submit_average_files
from clickodds.plans.export import export_predictions
from clickodds.queries.files import CHOSEN_AVERAGES_SQL
from clickodds.session import create_small_df
from clickodds.sources.folders import OutputFolder
from clickodds.sources.paths import SharedPath
from tests.samples import NAN, prediction_table, write_files
from tests.support import physical_plan, read_published, rows, settings


def read_exported_files(spark, output):
    root = Path(OutputFolder(spark, output).latest() / "files")
    return {
        str(path.relative_to(root)): path.read_text().split()
        for path in root.rglob("*.csv")
    }


def make_choices(spark, *models):
    choices = [(model, "simple_ave") for model in models]
    return create_small_df(spark, choices, "model string, folder string")


def test_export_aligns_lines_by_position_and_rerun_leaves_no_stale_files(spark, output):
    scores = [
        ("m", 1, "holdout", 30, 1, 0.5),
        ("m", 1, "holdout", 4, 0, 0.5),
        ("m", 2, "holdout", 30, 0, NAN),
        ("m", 2, "holdout", 9, 0, 0.5),
        ("m", 2, "test", 2**40, None, 0.5),
        ("void", 1, "test", 5, None, 7.0),
    ]
    export_predictions(prediction_table(spark, scores * 2), output, ("m", 1))
    averages = {
        "m_oof_0.500000000000.csv": ["is_attributed,pred", "0,0.5", ",0.5", "1,0.5"],
        "m_test.csv": ["click_id,is_attributed", "5,", "1099511627776,0.5"],
    }
    assert read_exported_files(spark, output) == {
        "output/m/fold_1/oof_pred.csv": ["is_attributed,pred", "0,0.5", ",", "1,0.5"],
        "output/m/fold_2/oof_pred.csv": ["is_attributed,pred", ",", "0,0.5", "0,"],
        "output/m/fold_2/test_pred.csv": ["click_id,pred", "5,", "1099511627776,0.5"],
        **{f"simple_ave/{name}": lines for name, lines in averages.items()},
        **{f"exponential_ave/{name}": lines for name, lines in averages.items()},
    }
    missing_scores_df = read_published(spark, output, "gaps").filter(
        "source = 'fold_2'"
    )
    assert rows(missing_scores_df, "role", "id") == [
        ("holdout", 4),
        ("holdout", 30),
        ("test", 5),
    ]

    export_predictions(prediction_table(spark, scores[:1]), output, ("m", 1))
    simple_average_files = [
        name for name in read_exported_files(spark, output) if "simple" in name
    ]
    assert simple_average_files == ["simple_ave/m_oof_none.csv"]


def test_export_preserves_line_order_across_write_tasks(
    spark, output, many_tasks, monkeypatch
):
    part_counts = []
    original_child_names = SharedPath.child_names

    def spy_child_names(path):
        names = original_child_names(path)
        if "file_no=" in path.absolute():
            part_counts.append(len(names))
        return names

    monkeypatch.setattr(SharedPath, "child_names", spy_child_names)
    scores = [
        ("m", 1, "test", click_id, None, 0.5) for click_id in reversed(range(500))
    ]
    exported_df = export_predictions(prediction_table(spark, scores), output)
    assert len(part_counts) == 3 and min(part_counts) > 1
    expected = [f"{click_id},0.5" for click_id in range(500)]
    assert [lines[1:] for lines in read_exported_files(spark, output).values()] == [
        expected
    ] * 3
    assert exported_df.filter("row_position = click_id").count() == 1500


@pytest.mark.parametrize("model", ["", "..", "a/b", "x" * 300])
def test_model_name_must_be_a_valid_directory_name(spark, output, model):
    with pytest.raises(ValueError, match="name of a folder"):
        export_predictions(
            prediction_table(spark, [(model, 1, "test", 1, None, 0.5)]), output
        )


def test_export_is_empty_without_valid_scores(spark, output):
    invalid_df = prediction_table(spark, [("m", 1, "test", 1, None, NAN)])
    assert rows(export_predictions(invalid_df, output)) == []


def test_misaligned_lines_are_quarantined_with_reason(spark, tmp_path, output):
    holdout_header = "is_attributed,pred"
    test_header = "click_id,is_attributed"
    files = {
        "r/simple_ave/a_oof_0.9.csv": [holdout_header, "1,1", "0,0", "1,0.5", "0,0.5"],
        "r/simple_ave/a_oof_0.8.csv": [holdout_header, "0,0"],
        "r/simple_ave/a_test.csv": [test_header, "7,1", "7,0", "8,0.5"],
        "r/simple_ave/b_oof_0.1.csv": [holdout_header, "1,0", "0,1", "0,0.5"],
        "r/simple_ave/b_test.csv": [test_header, "7.0,0.5"],
        "r/simple_ave/c_test.csv": [test_header, "7,0.5"],
        "s/simple_ave/b_oof_0.1.csv": [holdout_header, "0,1"],
        "s/simple_ave/b_test.csv": [test_header, "7,0.25"],
    }
    input_dir = write_files(tmp_path / "runs", files)
    result_df = submit_average_files(
        spark, input_dir, make_choices(spark, *"abcd"), output, step=0.25
    )
    assert rows(result_df) == [("r", 7, 0.875, 2, 1.0), ("s", 7, 0.25, 1, None)]
    assert rows(read_published(spark, output, "winners"))[0] == (
        "r",
        ["a", "b"],
        [0.75, 0.25],
        1.0,
    )
    assert ("r", "holdout", "a", "b", 2, 2) in rows(
        read_published(spark, output, "disagreement")
    )
    assert rows(read_published(spark, output, "quarantine")) == [
        ("r/simple_ave/a_oof_0.8.csv", 2, "older_file"),
        ("r/simple_ave/a_oof_0.9.csv", 4, "labels_disagree"),
        ("r/simple_ave/a_oof_0.9.csv", 5, "unmatched"),
        ("r/simple_ave/a_test.csv", 3, "repeated_click"),
        ("r/simple_ave/a_test.csv", 4, "unmatched"),
        ("r/simple_ave/b_oof_0.1.csv", 4, "labels_disagree"),
        ("r/simple_ave/c_test.csv", 2, "model_lacks_a_role"),
    ]
    (submission_path,) = Path(output).glob("v000001/submissions/run=r/*.csv")
    assert submission_path.read_text().split() == [test_header, "7,0.875"]


def test_export_shuffles_once_and_scales_partitions_with_line_count(
    spark, output, monkeypatch
):
    plans = []
    original_write_text = DataFrameWriter.text

    def spy_write_text(writer, path):
        plans.append(physical_plan(writer._df))
        original_write_text(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", spy_write_text)
    scores = [("m", 1, "test", click_id, None, 0.5) for click_id in range(400)]
    with settings(spark, {"spark.clickodds.taskRows": "10"}):
        exported_df = export_predictions(prediction_table(spark, scores), output)
    (num_partitions,) = re.findall(
        r"Exchange \w+partitioning\([^)]*\bid#[^)]*, (\d+)\)", plans[0]
    )
    assert int(num_partitions) >= 30
    assert exported_df.filter("row_position = click_id").count() == 1200
    assert rows(read_published(spark, output, "gaps")) == []
