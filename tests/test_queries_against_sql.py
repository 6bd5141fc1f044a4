"""Check every query that can be expressed in SQL against its reference SQL."""

import pytest

from clickodds.queries import (
    evaluation,
    feature_sets,
    files,
    groups,
    preparation,
    sequences,
    splits,
    stores,
    streams,
)
from tests.support import assert_same_table, data_dir, run_all, run_sql

SQL_BY_QUERY = {
    files.ingest_labelled_clicks: files.LABELLED_CLICKS_SQL,
    files.ingest_unlabelled_clicks: files.UNLABELLED_CLICKS_SQL,
    files.click_file_audit: files.CLICK_FILE_AUDIT_SQL,
    files.number_csv_rows: files.NUMBERED_ROWS_SQL,
    files.read_fold_prediction_files: files.FOLD_PREDICTIONS_SQL,
    files.read_submission_files: files.SUBMISSION_FILES_SQL,
    files.read_chosen_average_files: files.CHOSEN_AVERAGES_SQL,
    splits.split_validation_tail: splits.VALIDATION_TAIL_SQL,
    splits.take_row_range: splits.ROW_RANGE_SQL,
    splits.stack_click_roles: splits.STACKED_ROLES_SQL,
    feature_sets.features_basic: feature_sets.BASIC_FEATURES_SQL,
    feature_sets.features_extended: feature_sets.EXTENDED_FEATURES_SQL,
    feature_sets.features_gaps: feature_sets.GAP_FEATURES_SQL,
    feature_sets.features_gaps_by_time: feature_sets.TIMED_GAP_FEATURES_SQL,
    feature_sets.features_from_specs: feature_sets.SPEC_FEATURES_SQL,
    groups.group_click_counts: groups.GROUP_COUNTS_SQL,
    groups.group_distinct_counts: groups.DISTINCT_COUNTS_SQL,
    groups.group_time_moments: groups.TIME_MOMENTS_SQL,
    groups.group_hour_skew: groups.HOUR_SKEW_SQL,
    groups.attach_stored_group_stats: groups.STORED_STATS_SQL,
    groups.merge_group_stats: groups.MERGED_STATS_SQL,
    sequences.click_time_parts: sequences.TIME_PARTS_SQL,
    sequences.running_click_counts: sequences.RUNNING_COUNTS_SQL,
    sequences.click_gaps_in_time_order: sequences.TRUE_GAPS_SQL,
    sequences.next_click_sentinel: sequences.NEXT_CLICK_SQL,
    preparation.standardize_predictors: preparation.STANDARDIZED_SQL,
    preparation.label_encode_categories: preparation.CATEGORY_CODES_SQL,
    preparation.narrow_feature_types: preparation.NARROW_TYPES_SQL,
    preparation.assemble_weighted_matrix: preparation.WEIGHTED_MATRIX_SQL,
    preparation.vocabulary_sizes: preparation.VOCABULARY_SIZES_SQL,
    preparation.class_balance: preparation.CLASS_BALANCE_SQL,
    preparation.profile_feature_columns: preparation.COLUMN_PROFILE_SQL,
    stores.write_prediction_store: stores.STORE_INVENTORY_SQL,
    stores.replace_rerun_folds: stores.REPLACED_FOLDS_SQL,
    stores.export_prediction_files: stores.EXPORTED_LINES_SQL,
    evaluation.auc_per_fold: evaluation.FOLD_AUC_SQL,
    evaluation.loss_and_accuracy: evaluation.LOSS_AND_ACCURACY_SQL,
    evaluation.model_disagreement: evaluation.DISAGREEMENT_SQL,
    evaluation.compare_average_variants: evaluation.AVERAGE_VARIANTS_SQL,
    evaluation.check_prediction_alignment: evaluation.ALIGNMENT_SQL,
    streams.stream_append_clicks: streams.DATED_LOG_SQL,
    streams.stream_hourly_ip_counts: streams.HOURLY_COUNTS_SQL,
    streams.stream_click_history: streams.CLICK_HISTORY_SQL,
    streams.stream_next_click: streams.SUCCESSORS_SQL,
    streams.stream_ip_distinct_counts: streams.IP_VARIETY_SQL,
    streams.stream_fold_average: streams.RUNNING_AVERAGES_SQL,
}
# Force multiple tasks for every scan and shuffle, and use a non-UTC session time zone.
ADVERSARIAL_SESSION_CONFIG = {
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.files.minPartitionNum": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}

each_query = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def on_typical_data(spark):
    return run_all(spark, SQL_BY_QUERY, data_dir("sf0.001"))


@each_query
def test_query_matches_sql_on_typical_data(query, on_typical_data):
    assert_same_table(
        on_typical_data[query].result(),
        run_sql(SQL_BY_QUERY[query], data_dir("sf0.001")),
    )
