"""Import external predictions into a prediction store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickodds.functions.logic import first_matching_name
from clickodds.functions.probability import is_usable, valid_score_or_null
from clickodds.operators.predictions import (
    FILE_KEY,
    filter_valid_predictions,
    deduplicate_predictions,
)
from clickodds.sources.parquet import write_table
from clickodds.sources.prediction_store import (
    PredictionFile,
    PredictionStore,
    is_in_combinations,
)


def store_valid_predictions(store: PredictionStore, predictions: DataFrame) -> None:
    """Deduplicate and store valid predictions; invalid ones go to the version's ``quarantine``."""
    pred = F.col("pred")
    reason = first_matching_name(
        {
            "no_score": pred.isNull(),
            "not_a_number": F.isnan(pred),
            "out_of_range": F.lit(True),
        }
    )
    invalid_df = deduplicate_predictions(
        predictions.filter(~is_usable(pred))
    ).withColumn("reason", reason)
    with store.writing(
        _partition_by_file(filter_valid_predictions(predictions))
    ) as version:
        write_table(invalid_df, version / "quarantine")


def store_all_predictions(store: PredictionStore, predictions: DataFrame) -> None:
    """Deduplicate and store all predictions, replacing invalid scores with null."""
    cleaned_df = deduplicate_predictions(predictions).withColumn(
        "pred", valid_score_or_null(F.col("pred"))
    )
    store.write(_partition_by_file(cleaned_df))


def apply_reruns(store: PredictionStore, reruns: DataFrame) -> list[PredictionFile]:
    """Replace each file with its latest rerun by ``run_no``, and return the replaced files.

    Runs no newer than the stored run are ignored, so duplicate and out-of-order reruns are safe.
    """
    stored_runs = {file: entry.run_no for file, entry in store.contents().items()}
    newer_runs = {}
    for *key, run_no in reruns.groupBy(*FILE_KEY).agg(F.max("run_no")).collect():
        file = PredictionFile(*key)
        if stored_runs.get(file) is None or run_no > stored_runs[file]:
            newer_runs[file] = run_no
    if newer_runs:
        run_keys = [(*file, run_no) for file, run_no in newer_runs.items()]
        store_all_predictions(
            store, reruns.filter(is_in_combinations((*FILE_KEY, "run_no"), run_keys))
        )
    return list(newer_runs)


def inventory(store: PredictionStore) -> DataFrame:
    """Return the row count, ID range, mean score and install count of each active file."""
    return (
        store.read()
        .groupBy(*FILE_KEY)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.avg("pred").alias("mean_pred"),
            F.sum("label").alias("positives"),
        )
    )


def _partition_by_file(predictions: DataFrame) -> DataFrame:
    """Rebalance by file key to avoid small output files; Spark still splits large partitions."""
    return predictions.hint("rebalance", *FILE_KEY)
