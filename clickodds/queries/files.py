"""Queries that load, audit and export CSV files."""

from pyspark.sql import DataFrame, SparkSession

from clickodds.plans import ingestion
from clickodds.schema import LABELLED_CLICK_SCHEMA
from clickodds.sources.click_files import audit_click_files
from clickodds.sources.csv_tables import read_numbered_csv, write_ordered_csv
from clickodds.sources.scratch import scratch_folder
from clickodds.sources.tables import read_table

# CTEs that split raw CSV lines and extract each data line's fields as strings by header name.
_FIELDS = """split AS (
    SELECT file_path, line_no,
        [trim(part, ' ' || chr(13)) FOR part IN string_split(line_text, ',')] AS parts
    FROM {lines}
), fields AS (
    SELECT file_path, line_no, names, len(parts) = len(names) AS whole,
        parts[list_position(names, 'click_id')] AS click_id,
        parts[list_position(names, 'ip')] AS ip,
        parts[list_position(names, 'app')] AS app,
        parts[list_position(names, 'device')] AS device,
        parts[list_position(names, 'os')] AS os,
        parts[list_position(names, 'channel')] AS channel,
        parts[list_position(names, 'click_time')] AS click_time,
        parts[list_position(names, 'is_attributed')] AS is_attributed,
        parts[list_position(names, 'pred')] AS pred
    FROM split
    LEFT JOIN (SELECT file_path, parts AS names FROM split WHERE line_no = 1) USING (file_path)
    WHERE line_no <> 1
)"""

_CLICK_LINES = f"""{_FIELDS.format(lines="click_file_lines")}, checked AS (
    SELECT *,
        list_has_all(names, ['ip', 'app', 'device', 'os', 'channel', 'click_time']) AS good_header,
        regexp_full_match(click_id, '[0-9]+')
            AND try_cast(click_id AS UINTEGER) IS NOT NULL AS good_click_id,
        regexp_full_match(ip || app || device || os || channel, '[0-9]+')
            AND try_cast(ip AS UINTEGER) IS NOT NULL
            AND list_count([try_cast(code AS USMALLINT) FOR code IN [app, device, os, channel]]) = 4
            AS good_ids,
        regexp_full_match(click_time, '[0-9-]{{10}} [0-9:]{{8}}') AND click_time
            IS NOT DISTINCT FROM try_strptime(click_time, '%Y-%m-%d %H:%M:%S')::TEXT AS good_time,
        is_attributed IN ('0', '1') AS good_label
    FROM fields
)"""

_TYPED_CLICK = """try_cast(ip AS BIGINT) AS ip, try_cast(app AS INT) AS app,
    try_cast(device AS INT) AS device, try_cast(os AS INT) AS os,
    try_cast(channel AS INT) AS channel, try_cast(click_time AS TIMESTAMP) AS click_time"""

_DECIMAL = r"'([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_SCORE_LINES = rf"""{_FIELDS.format(lines="score_file_lines")}, typed AS (
    SELECT file_path, line_no,
        if(regexp_full_match(click_id, '[0-9]{{1,18}}(\.0)?'),
            try_cast(split_part(click_id, '.', 1) AS BIGINT), NULL) AS id,
        if(regexp_full_match(is_attributed, '[01](\.0)?'),
            try_cast(is_attributed[1] AS INT), NULL) AS outcome,
        if(regexp_full_match(pred, {_DECIMAL}), try_cast(pred AS DOUBLE), NULL) AS score,
        if(regexp_full_match(is_attributed, {_DECIMAL}),
            try_cast(is_attributed AS DOUBLE), NULL) AS chance
    FROM fields
    WHERE whole
)"""

LABELLED_CLICKS_SQL = f"""
WITH {_CLICK_LINES}
SELECT file_path, line_no, {_TYPED_CLICK}, try_cast(is_attributed AS INT) AS is_attributed
FROM checked
WHERE good_header AND whole AND good_ids AND good_time AND good_label
"""


def ingest_labelled_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw labelled click files into typed rows, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "click_file_lines")
    return ingestion.ingest_labelled(spark, lines, scratch_folder(spark))


UNLABELLED_CLICKS_SQL = f"""
WITH {_CLICK_LINES}
SELECT file_path, line_no, try_cast(click_id AS BIGINT) AS click_id, {_TYPED_CLICK}
FROM checked
WHERE good_header AND whole AND good_ids AND good_time AND good_click_id
"""


def ingest_unlabelled_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw unlabelled click files into typed rows, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "click_file_lines")
    return ingestion.ingest_unlabelled(spark, lines, scratch_folder(spark))


CLICK_FILE_AUDIT_SQL = f"""
WITH {_CLICK_LINES}
SELECT file_path,
    CASE
        WHEN names IS NULL OR NOT good_header
            OR NOT list_has_any(names, ['is_attributed', 'click_id']) THEN 'bad_header'
        WHEN NOT whole THEN 'field_count'
        WHEN NOT good_ids OR (click_id IS NOT NULL AND NOT good_click_id) THEN 'bad_id'
        WHEN NOT good_time THEN 'bad_time'
        WHEN NOT good_label THEN 'bad_label'
        ELSE 'valid'
    END AS verdict,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM checked
GROUP BY ALL
"""


def click_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines, and the rejected lines by reason, in each raw click file."""
    return audit_click_files(read_table(spark, data_dir, "click_file_lines"))


NUMBERED_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_position, * EXCLUDE (row_id) FROM train_clicks
"""


def number_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training log to CSV without its key, then read it back numbered in file order."""
    path = f"{scratch_folder(spark)}/log"
    write_ordered_csv(read_table(spark, data_dir, "train_clicks"), path, key="row_id")
    return read_numbered_csv(spark, path, LABELLED_CLICK_SCHEMA, "row_position")


FOLD_PREDICTIONS_SQL = rf"""
WITH {_SCORE_LINES}
SELECT file_path, line_no - 2 AS row_position, split_part(file_path, '/', 3) AS model,
    try_cast(split_part(file_path, '/', 4)[6:] AS INT) AS fold,
    if(file_path LIKE '%/oof_pred.csv', 'holdout', 'test') AS role,
    if(role = 'test', id, NULL) AS click_id, if(role = 'holdout', outcome, NULL) AS label,
    score AS pred
FROM typed
WHERE regexp_full_match(file_path, '[^/]+/output/[^/]+/fold_[0-9]{{1,9}}/(oof|test)_pred\.csv')
    AND coalesce(click_id, label) IS NOT NULL AND score <= 1
"""


def read_fold_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows from all per-fold score files, parsing model, fold and role from the path."""
    lines = read_table(spark, data_dir, "score_file_lines")
    return ingestion.ingest_fold_predictions(spark, lines, scratch_folder(spark)).drop(
        "line_no"
    )


SUBMISSION_FILES_SQL = rf"""
WITH {_SCORE_LINES}
SELECT file_path, line_no, split_part(file_path, '/', 3)[:-5] AS submission, id AS click_id,
    chance AS is_attributed
FROM typed
WHERE regexp_full_match(file_path, '[^/]+/data/[^/]+\.csv') AND id IS NOT NULL AND chance <= 1
"""


def read_submission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows from all completed submission files for blending."""
    lines = read_table(spark, data_dir, "score_file_lines")
    return ingestion.ingest_submissions(spark, lines, scratch_folder(spark))


CHOSEN_AVERAGES_SQL = rf"""
WITH {_SCORE_LINES}, chosen AS (
    SELECT typed.*, model, split_part(file_path, '/', 3)[length(model) + 1:] AS ending
    FROM typed JOIN variant_choices
        ON split_part(file_path, '/', 2) = folder
        AND starts_with(split_part(file_path, '/', 3), model)
    WHERE regexp_full_match(file_path, '[^/]+/[^/]+/[^/]+')
)
SELECT file_path, line_no, model, 'holdout' AS role, try_cast(ending[6:-5] AS DOUBLE) AS named_auc,
    NULL::BIGINT AS click_id, outcome AS label, score AS pred
FROM chosen
WHERE regexp_full_match(ending, '_oof_[0-9]+\.[0-9]+\.csv') AND outcome IS NOT NULL AND score <= 1
UNION ALL
SELECT file_path, line_no, model, 'test', NULL, id, NULL, chance
FROM chosen
WHERE ending = '_test.csv' AND id IS NOT NULL AND chance <= 1
"""


def read_chosen_average_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows from the files for each model's chosen averaging method."""
    lines = read_table(spark, data_dir, "score_file_lines")
    choices = read_table(spark, data_dir, "variant_choices")
    return ingestion.ingest_chosen_averages(
        spark, lines, choices, scratch_folder(spark)
    )
