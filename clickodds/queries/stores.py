"""Queries that populate and update a prediction store, or export scores to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.operators.predictions import unlabelled_predictions
from clickodds.plans.export import export_predictions
from clickodds.plans.store_upkeep import (
    apply_reruns,
    inventory,
    store_all_predictions,
    store_valid_predictions,
)
from clickodds.queries.shared_sql import AVERAGES, SCORES, auc_sql
from clickodds.sources.prediction_store import PredictionStore
from clickodds.sources.scratch import scratch_folder
from clickodds.sources.tables import read_scores, read_table, read_test_scores

STORE_INVENTORY_SQL = f"""
WITH {SCORES}
SELECT model, fold, role, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
    avg(pred) AS mean_pred, sum(label)::BIGINT AS positives
FROM usable
GROUP BY ALL
"""


def write_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all valid holdout and test scores to a prediction store and return its inventory."""
    store = PredictionStore(spark, scratch_folder(spark))
    store_valid_predictions(store, read_scores(spark, data_dir))
    return inventory(store)


REPLACED_FOLDS_SQL = """
SELECT DISTINCT model, fold, click_id, run_no, if(pred BETWEEN 0 AND 1, pred, NULL) AS pred
FROM (SELECT * FROM test_scores UNION ALL BY NAME SELECT * FROM rerun_scores)
QUALIFY run_no IS NOT DISTINCT FROM max(run_no) OVER (PARTITION BY model, fold)
"""


def replace_rerun_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each retrained fold with its latest run and return the stored test scores."""
    store = PredictionStore(spark, scratch_folder(spark))
    store_all_predictions(store, read_test_scores(spark, data_dir))
    reruns_df = read_table(spark, data_dir, "rerun_scores")
    apply_reruns(store, unlabelled_predictions(reruns_df, run_no="int"))
    return store.read().select(
        "model", "fold", F.col("id").alias("click_id"), "run_no", "pred"
    )


EXPORTED_LINES_SQL = f"""
WITH {AVERAGES}, averaged AS (
    SELECT model, 'simple_ave' AS source, role, id, label, simple_pred AS pred FROM averages
    UNION ALL
    SELECT model, 'exponential_ave', role, id, label, logit_pred FROM averages
), entries AS (
    FROM averaged
    UNION ALL
    SELECT model, 'fold_' || fold, role, id, label, if(pred BETWEEN 0 AND 1, pred, NULL) FROM scores
), positions AS (
    SELECT role, id, row_number() OVER (PARTITION BY role ORDER BY id) - 1 AS row_position
    FROM (SELECT DISTINCT role, id FROM scores)
)
SELECT model, source, role, row_position, if(role = 'test', id, NULL) AS click_id, label, pred,
    round(auc, 12) AS named_auc
FROM (SELECT DISTINCT model, source, role FROM entries WHERE pred IS NOT NULL)
JOIN positions USING (role)
LEFT JOIN entries USING (model, source, role, id)
LEFT JOIN ({auc_sql("averaged", "model, source, role", "round(pred, 12)")})
    USING (model, source, role)
"""


def export_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fold scores and their simple and logit averages to CSV, and return the rows."""
    return export_predictions(read_scores(spark, data_dir), scratch_folder(spark))
