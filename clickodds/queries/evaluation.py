"""Queries that evaluate stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from clickodds.operators import metrics
from clickodds.operators.averaging import compare_averages, member_scores
from clickodds.operators.predictions import (
    check_alignment,
    score_columns,
    filter_valid_predictions,
)
from clickodds.queries.blends import BLEND_MEMBERS
from clickodds.queries.shared_sql import AVERAGES, MEMBER_SCORES, SCORES, auc_sql
from clickodds.sources.tables import read_holdout_scores, read_scores

FOLD = ("model", "fold")

FOLD_AUC_SQL = f"WITH {SCORES} {auc_sql('usable', 'model, fold', 'pred')}"


def auc_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact holdout ROC AUC per model and fold."""
    return metrics.roc_auc(
        filter_valid_predictions(read_holdout_scores(spark, data_dir)), FOLD
    )


def approx_auc_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the holdout ROC AUC per model and fold to within 0.001, without sorting scores."""
    return metrics.approx_roc_auc(
        filter_valid_predictions(read_holdout_scores(spark, data_dir)), FOLD
    )


LOSS_AND_ACCURACY_SQL = f"""
WITH {SCORES}, losses AS (
    SELECT *, least(greatest(pred, 1e-10), 1 - 1e-10) AS p, -ln(if(label = 1, p, 1 - p)) AS loss,
        1 + 199 * label AS weight
    FROM usable
    WHERE role = 'holdout'
)
SELECT model, fold, count(*) AS row_count, avg(loss) AS log_loss,
    sum(weight * loss) / sum(weight) AS weighted_log_loss,
    avg(((pred > 0.5) = (label = 1))::INT) AS accuracy
FROM losses
GROUP BY ALL
"""


def loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, weighted log loss (positive weight 200) and accuracy per model and fold."""
    scores = filter_valid_predictions(read_holdout_scores(spark, data_dir))
    return metrics.loss_and_accuracy(scores, FOLD, positive_weight=200)


DISAGREEMENT_SQL = f"""
WITH {MEMBER_SCORES}, decisions AS (
    SELECT role, id, model, round(score, 12) > 0.5 AS yes FROM member_scores
)
SELECT role, model_a, model_b, count(differ) AS compared, count(*) FILTER (differ) AS disagreements
FROM (
    SELECT unnest(['holdout', 'test']) AS role, a.model AS model_a, b.model AS model_b
    FROM members AS a, members AS b
)
LEFT JOIN (
    SELECT role, a.model AS model_a, b.model AS model_b, a.yes <> b.yes AS differ
    FROM decisions AS a JOIN decisions AS b USING (role, id)
) USING (role, model_a, model_b)
GROUP BY ALL
"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairwise class disagreements between blend members; diverse models blend best."""
    scores = member_scores(read_scores(spark, data_dir), BLEND_MEMBERS, label_file=None)
    return metrics.pairwise_disagreement(scores, score_columns(BLEND_MEMBERS))


AVERAGE_VARIANTS_SQL = f"""
WITH {AVERAGES}
SELECT model, plain.positives + plain.negatives AS row_count, plain.auc AS simple_auc,
    odds.auc AS logit_auc, if(odds.auc > plain.auc, 'logit', 'simple') AS better
FROM ({auc_sql("averages", "model", "round(simple_pred, 12)")}) AS plain
JOIN ({auc_sql("averages", "model", "round(logit_pred, 12)")}) AS odds USING (model)
"""


def compare_average_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout ROC AUC of each model's simple and logit averages."""
    return compare_averages(read_holdout_scores(spark, data_dir))


ALIGNMENT_SQL = f"""
WITH {SCORES}
SELECT role, model, fold, count(*) AS row_count, count(*) - count(DISTINCT id) AS repeated_rows,
    any_value(all_ids) - count(DISTINCT id) AS missing_ids,
    count(DISTINCT id) FILTER (pred IS NULL OR isnan(pred) OR pred NOT BETWEEN 0 AND 1)
        AS unusable_ids,
    count(DISTINCT id) FILTER (label <> trusted) AS label_mismatches,
    repeated_rows + missing_ids + unusable_ids + label_mismatches = 0 AS aligned
FROM delivered
JOIN (SELECT role, count(DISTINCT id) AS all_ids FROM delivered GROUP BY role) USING (role)
LEFT JOIN (SELECT role, id, label AS trusted FROM scores WHERE model = 'baseline' AND fold = 1)
    USING (role, id)
GROUP BY role, model, fold
"""


def check_prediction_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check prediction files for missing or duplicate IDs, invalid scores and label mismatches."""
    return check_alignment(read_scores(spark, data_dir))
