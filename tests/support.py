"""Helpers that build small tables and compare results."""

import io
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickodds.sources.folders import OutputFolder

TABLES = (
    "train_clicks",
    "holdout_clicks",
    "test_clicks",
    "holdout_scores",
    "test_scores",
    "rerun_scores",
    "submissions",
    "click_file_lines",
    "score_file_lines",
    "feature_specs",
    "variant_choices",
)
# Force small inputs through the code paths for hot keys and lookup tables too large to broadcast.
FORCE_SKEW_JOIN_CONFIG = {
    "spark.clickodds.hotKeyRows": "2",
    "spark.clickodds.broadcastBytes": "0",
}


def data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffle_meter(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the block's shuffle write bytes per stage."""
    context = spark.sparkContext._jsc.sc()
    shuffle_write_bytes = []
    first_stage_id = context.dagScheduler().nextStageId()
    yield shuffle_write_bytes
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # Long-running sessions evict skipped stages from the status store immediately.
        # These stages wrote no shuffle data, so they are safe to ignore.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        shuffle_write_bytes.append(
            context.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        )


def run_all(
    spark: SparkSession, queries: Iterable[Callable], input_dir: str
) -> dict[Callable, Future]:
    """Run queries concurrently. Each future returns an Arrow table or raises its query's error."""

    def run_query(query: Callable) -> pa.Table:
        return query(spark, input_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


def run_sql(sql: str, input_dir: str, tables: Iterable[str] = TABLES) -> pa.Table:
    """Run SQL in DuckDB with the given Parquet tables from ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=2e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Sort the rows in Spark and collect them as tuples."""
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return float(((positives > negatives) + 0.5 * (positives == negatives)).mean())


def app_rate_auc(train: pd.DataFrame, holdout: pd.DataFrame) -> float:
    """Compute a baseline AUC by scoring each holdout click with its app's training install rate."""
    install_rates = train.groupby("app")["is_attributed"].mean()
    scores = holdout["app"].map(install_rates).fillna(train["is_attributed"].mean())
    return pairwise_auc(holdout["is_attributed"], scores)


def read_valid_clicks(input_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{input_dir}/{table_name}.parquet").dropna(
        subset=["device", "os"]
    )


def read_published(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the latest committed version of an output directory."""
    return spark.read.parquet(OutputFolder(spark, output_dir).latest() / table_name)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def reference_logistic_probabilities(
    train_features, labels, positive_weight: float, test_features
) -> np.ndarray:
    """Fit a logistic regression and return predicted probabilities for ``test_features``.

    The objective is the weighted log loss plus half the squared L2 norm of the coefficients.
    """
    design_matrix = np.column_stack([train_features, np.ones(len(train_features))])
    weights = np.where(labels == 1, positive_weight, 1.0)
    penalty = np.diag([1.0] * train_features.shape[1] + [0.0])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(80):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (weights * (probs - labels)) + penalty @ coefficients
        )
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix + penalty
        )
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return 1 / (1 + np.exp(-test_features @ coefficients[:-1] - coefficients[-1]))
