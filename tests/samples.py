"""Small test datasets. All data is synthetic, including the malformed lines."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from clickodds.operators.roles import ClickLogs
from clickodds.schema import LABELLED_LOG_SCHEMA, PREDICTION_SCHEMA, to_ddl
from clickodds.session import create_small_df

NAN = float("nan")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
EDGE_CASE_TIMES = (
    datetime(2024, 3, 10, 2, 30),  # Falls in New York's daylight saving time gap
    datetime(2024, 2, 10, 2, 30),
    datetime(2024, 2, 29, 23, 59, 59, 750_000),
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
)

CLICK_FILES = {
    "drop_1/labelled.csv": [
        "ip,app,device,os,channel,click_time,is_attributed",
        "1,2,3,4,5,2024-01-01 00:00:00,0",
        "1,2,3,4,5,2024-01-01 00:00:00,0",
        " 4294967295 ," + "0" * 40 + "7,65535,0,0,2024-02-29 23:59:59,1\r",
        "4294967296,2,3,4,5,2024-01-01 00:00:00,0",
        "1,65536,3,4,5,2024-01-01 00:00:00,0",
        "1,2,,4,5,2024-01-01 00:00:00,0",
        "+1,2,3,4,5,2024-01-01 00:00:00,0",
        "1,１２,3,4,5,2024-01-01 00:00:00,0",
        "1,\t2,3,4,5,2024-01-01 00:00:00,0",
        "9" * 20_000 + ",2,3,4,5,2024-01-01 00:00:00,0",
        "1,2,3,4,5,2023-02-29 00:00:00,0",
        "1,2,3,4,5,2024-01-01 24:00:00,0",
        "1,2,3,4,5,2024-01-01 23:59:60,0",
        "1,2,3,4,5,2024-1-1 0:00:00,0",
        "1,2,3,4,5,2024-01-01T00:00:00,0",
        "1,2,3,4,5,2024-01-01 00:00:00,1.0",
        "1,2,3,4,5,2024-01-01 00:00:00,0,",
        "",
        "ip,app,device,os,channel,click_time,is_attributed",
    ],
    "drop_1/a+b 100%/shuffled.csv": [
        " click_time ,os,ip,tag,device,channel,app,click_id,ip\r",
        "2024-03-10 02:30:00,4,1,新年,3,5,2,77,junk\r",
        "2024-03-10 02:30:00,4,1,,3,5,2,-1,9\r",
    ],
    "drop_2/both.csv": [
        "click_id,ip,app,device,os,channel,click_time,is_attributed",
        "x,1,2,3,4,5,2024-01-01 00:00:00,1",
        "8,1,2,3,4,5,2024-01-01 00:00:00,yes",
    ],
    "drop_2/misspelt.csv": [
        "IP,app,device,os,channel,click_time,is_attributed",
        "1,2,3,4,5,2024-01-01 00:00:00,0",
    ],
    "drop_2/only_header.csv": ["ip,app,device,os,channel,click_time,is_attributed"],
}

_EDGE_CASE_SCORES = [
    "1e-05",
    " .5 ",
    "1.",
    "1E0",
    "nan",
    "inf",
    "-0.0",
    "1.0001",
    "0.4.1",
    "",
    "0.5d",
]
_HOLDOUT_LINES = [
    "is_attributed,pred",
    "1.00,0.5",
    "0",
    *(f"1.0,{s}" for s in _EDGE_CASE_SCORES),
]
_TEST_LINES = [
    "123456789012345678.0,0",
    "1234567890123456789,0",
    *(f"7,{s}" for s in _EDGE_CASE_SCORES),
]
SCORE_FILES = {
    "run/output/forest/fold_007/oof_pred.csv": _HOLDOUT_LINES,
    "run/output/forest/fold_7/test_pred.csv": ["click_id,pred\r", *_TEST_LINES],
    "run/output/forest/fold_8/test_pred.csv": ["click_id,is_attributed", *_TEST_LINES],
    "run/output/forest/fold_1234567890/oof_pred.csv": _HOLDOUT_LINES,
    "old/run/output/forest/fold_1/oof_pred.csv": _HOLDOUT_LINES,
    "run/simple_ave/forest_oof_0.91.csv": _HOLDOUT_LINES,
    "run/simple_ave/forest_oof_best.csv": _HOLDOUT_LINES,
    "run/simple_ave/forest_test.csv": ["click_id,is_attributed", *_TEST_LINES],
    "run/simple_ave/forest_2_test.csv": ["click_id,is_attributed", *_TEST_LINES],
    "run/exponential_ave/forest_test.csv": ["click_id,is_attributed", *_TEST_LINES],
    "run/data/A.b.csv": ["click_id,is_attributed", *_TEST_LINES],
    "run/data/B.csv": ["is_attributed,click_id", "0.25,3"],
    "run/Data/C.csv": ["is_attributed,click_id", "0.25,3"],
}


def random_clicks(
    count: int, seed: int, first_id: int = 0, odd: bool = False, hot_ip: int = 2**40
) -> list[tuple]:
    """Generate labelled clicks, with about a third from one hot IP and most installs from app 1."""
    rng = random.Random(seed)
    clicks = []
    for i in range(count):
        ip = hot_ip if rng.random() < 1 / 3 else rng.randrange(count // 8 + 1)
        app = rng.randrange(5)
        device = rng.choice([0, 0, 65535])
        os = rng.randrange(2)
        click_time = datetime(2023, 12, 30) + timedelta(minutes=10 * rng.randrange(400))
        if odd and rng.random() < 0.2:
            device, os = rng.choice([(None, os), (device, None), (None, None)])
        if odd and rng.random() < 0.1:
            click_time = rng.choice(EDGE_CASE_TIMES)
        label = int(rng.random() < (0.6 if app == 1 else 0.02))
        clicks.append(
            (first_id + 3 * i, ip, app, device, os, rng.randrange(3), click_time, label)
        )
    rng.shuffle(clicks)
    return clicks


def labelled_log(spark: SparkSession, clicks: list[tuple]) -> DataFrame:
    return create_small_df(spark, clicks, to_ddl(LABELLED_LOG_SCHEMA))


def click_logs(spark: SparkSession, train_rows: int = 600, seed: int = 0) -> ClickLogs:
    test_df = labelled_log(spark, random_clicks(50, seed + 2, odd=True))
    return ClickLogs(
        labelled_log(spark, random_clicks(train_rows, seed, odd=True)),
        labelled_log(spark, random_clicks(300, seed + 1, odd=True)),
        test_df.withColumnRenamed("row_id", "click_id").drop("is_attributed"),
    )


def prediction_table(spark: SparkSession, predictions: list[tuple]) -> DataFrame:
    return create_small_df(spark, predictions, to_ddl(PREDICTION_SCHEMA))


def as_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (path, line_number, text)
        for path, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def write_files(base_dir: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(base_dir)


def _scores(seed: int) -> list[tuple]:
    """Generate (id, model, fold, pred, label) rows. A quarter of the clicks have tied scores."""
    rng = random.Random(seed)
    fold_counts = {
        "baseline": 9,
        "boost_2": 9,
        "forest": 10,
        "boost_1": 2,
        "boost_3": 2,
        "forest_2": 2,
    }
    fold_counts |= {"Forest": 1, "": 1, "007": 1, "a/b=é": 1, "unusable": 1}
    records = []
    for click_id in [*range(-3, 56), 2**62 + 1]:
        label = rng.random() < 0.3
        for model, n_folds in fold_counts.items():
            for fold in range(1, n_folds + 1):
                pred = (
                    0.25 if click_id % 4 == 0 else min(1.0, rng.random() + 0.2 * label)
                )
                if click_id % 4 == 1 and rng.random() < 0.3:
                    pred = rng.choice([0.0, -0.0, 0.5, 1.0])
                if model == "unusable" or rng.random() < 0.01:
                    pred = rng.choice([None, NAN, -1.0, 1.0000001, float("inf")])
                flip_label = rng.random() < 0.003
                n_copies = rng.choices([0, 1, 3], [1, 200, 10])[0]
                records += [
                    (click_id, model, fold, pred, float(label != flip_label))
                ] * n_copies
    return [row for row in records if row[:3] != (7, "baseline", 1)]
