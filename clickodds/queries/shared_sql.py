"""DuckDB common table expressions (CTEs) shared by multiple queries."""

TIME_FIELDS = """
    hour(click_time)::INT AS hour, day(click_time)::INT AS day, month(click_time)::INT AS month,
    year(click_time)::INT AS year, (isodow(click_time) - 1)::INT AS wday,
    floor(epoch(click_time))::BIGINT AS seconds"""

# The training log with its time fields.
TRAIN_LOG = f"train AS (SELECT *, {TIME_FIELDS} FROM train_clicks)"

# `pooled` unions all three logs; `known` keeps the clicks with non-null device and os.
POOLED_LOGS = f"""pooled AS (
    SELECT *, {TIME_FIELDS}
    FROM (
        SELECT 'train' AS role, 0 AS role_rank, row_id AS id, ip, app, device, os, channel,
            click_time, is_attributed AS label
        FROM train_clicks
        UNION ALL
        SELECT 'holdout', 1, row_id, ip, app, device, os, channel, click_time, is_attributed
        FROM holdout_clicks
        UNION ALL
        SELECT 'test', 2, click_id, ip, app, device, os, channel, click_time, NULL FROM test_clicks
    )
), known AS (SELECT * FROM pooled WHERE device IS NOT NULL AND os IS NOT NULL)"""

# `counted` adds three per-IP count features to `known`.
COUNTED_CLICKS = f"""{POOLED_LOGS}, counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY ip, day, hour) AS qty,
        count(*) OVER (PARTITION BY ip, app) AS ip_app_count,
        count(*) OVER (PARTITION BY ip, app, os) AS ip_app_os_count
    FROM known
)"""

LOGIT_MACRO = "ln(least(greatest({0}, 1e-10), 1 - 1e-10) / (1 - least(greatest({0}, 1e-10), 1 - 1e-10)))"

# `delivered` unions both score tables, `scores` deduplicates, and `usable` keeps scores in [0, 1].
SCORES = """delivered AS (
    SELECT 'holdout' AS role, model, fold, row_id AS id, is_attributed::INT AS label, pred
    FROM holdout_scores
    UNION ALL
    SELECT 'test', model, fold, click_id, NULL, pred FROM test_scores
), scores AS (SELECT DISTINCT * FROM delivered),
usable AS (SELECT * FROM scores WHERE pred BETWEEN 0 AND 1 AND NOT isnan(pred))"""

# Simple and logit fold averages per model and click, with labels from the baseline's first fold.
AVERAGES = f"""{SCORES}, averages AS (
    SELECT model, role, id, any_value(labels.label) AS label, count(*)::INT AS folds,
        sum(pred ORDER BY fold) / count(*) AS simple_pred,
        1 / (1 + exp(-sum({LOGIT_MACRO.format("pred")} ORDER BY fold) / count(*))) AS logit_pred
    FROM usable
    LEFT JOIN (SELECT role, id, label FROM scores WHERE model = 'baseline' AND fold = 1) AS labels
        USING (role, id)
    GROUP BY model, role, id
)"""

# The five models in the blend and their per-click scores.
MEMBER_SCORES = f"""{AVERAGES}, members AS (
    SELECT unnest(['boost_1', 'boost_2', 'boost_3', 'forest', 'forest_2']) AS model
), member_scores AS (
    SELECT model, role, id, label, if(model = 'boost_2', logit_pred, simple_pred) AS score
    FROM averages JOIN members USING (model)
)"""


def auc_sql(table: str, group_by: str, score_expr: str) -> str:
    """Build SQL that computes ROC AUC per group from the positives' ranks, averaging ties."""
    return f"""
    SELECT {group_by}, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
        (sum(label * mid_rank) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT {group_by}, label, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mid_rank
        FROM {table}
        WHERE label IS NOT NULL
        WINDOW ranking AS (PARTITION BY {group_by} ORDER BY {score_expr})
    )
    GROUP BY {group_by}"""
