"""Queries that preprocess and profile model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.functions.logic import any_of
from clickodds.functions.numbers import overflows_unsigned, fast_round
from clickodds.functions.times import time_parts
from clickodds.operators import profiling
from clickodds.operators.feature_sets import (
    BASIC,
    HOURLY_CLICKS,
    IP_APP_COUNT,
    IP_APP_OS_VAR,
    FeatureSet,
)
from clickodds.operators.preparation import fit_scaler, label_encode, downcast_unsigned
from clickodds.operators.roles import filter_valid_clicks
from clickodds.plans.featurizing import export_matrix
from clickodds.plans.recipes import BOOST_BASIC
from clickodds.queries.shared_sql import COUNTED_CLICKS, POOLED_LOGS
from clickodds.schema import CODE_COLUMNS
from clickodds.sources.scratch import materialize, scratch_folder
from clickodds.sources.tables import read_click_logs, read_table

SCALED = FeatureSet(
    "scaled",
    (*CODE_COLUMNS, "hour", "day", "month", "year"),
    (IP_APP_COUNT, IP_APP_OS_VAR),
)
PROFILED = FeatureSet(
    "profiled", ("ip", *CODE_COLUMNS, "hour", "day"), (HOURLY_CLICKS, IP_APP_COUNT)
)

_Z_SCORE_TEMPLATE = "round(({0} - avg({0}) OVER ()) / greatest(stddev_samp({0}) OVER (), 1), 9) AS z_{0}"
STANDARDIZED_SQL = f"""
WITH {COUNTED_CLICKS}
SELECT role, id, label, {", ".join(map(_Z_SCORE_TEMPLATE.format, SCALED.predictors))}
FROM (
    SELECT *, coalesce(var_samp(hour) OVER (PARTITION BY ip, app, os), 0) AS ip_app_os_var
    FROM counted
)
"""


def standardize_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for ten predictors across all roles.

    The standard deviation is floored at 1 to avoid amplifying near-constant predictors.
    """
    features_df = SCALED.add_to(
        filter_valid_clicks(read_click_logs(spark, data_dir).pooled())
    )
    features_df = materialize(
        features_df.select("role", "id", "label", *SCALED.predictors)
    )
    scaled_df = fit_scaler(features_df, SCALED.predictors).transform(features_df)
    z_scores = (
        fast_round(F.col(name), 9).alias(f"z_{name}") for name in SCALED.predictors
    )
    return scaled_df.select("role", "id", "label", *z_scores)


_CODE_TEMPLATE = "if({0} IS NULL, NULL, dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1)::INT AS {0}_code"
CATEGORY_CODES_SQL = f"""
WITH {POOLED_LOGS}
SELECT role, id, {", ".join(map(_CODE_TEMPLATE.format, BASIC.plain))} FROM pooled
"""


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the seven categorical inputs as dense, order-preserving codes shared by all logs."""
    clicks_df = read_click_logs(spark, data_dir).pooled().withColumns(time_parts())
    encoded_df = label_encode(clicks_df, BASIC.plain)
    return encoded_df.select("role", "id", *(f"{name}_code" for name in BASIC.plain))


NARROW_TYPES_SQL = f"""
WITH {COUNTED_CLICKS}
SELECT role, id, year % 256 AS year_u8, (qty % 65536)::INT AS qty_u16,
    (ip_app_count % 65536)::INT AS ip_app_count_u16,
    (ip_app_os_count % 65536)::INT AS ip_app_os_count_u16,
    greatest(qty, ip_app_count, ip_app_os_count) > 65535 AS count_wrapped
FROM counted
"""


def narrow_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the year to uint8 and counts to uint16 for export, flagging count overflows."""
    count_cols = [feature.name for feature in BASIC.features]
    features_df = BASIC.add_to(
        filter_valid_clicks(read_click_logs(spark, data_dir).pooled())
    )
    downcast_df = downcast_unsigned(
        features_df, {"year": 8, **dict.fromkeys(count_cols, 16)}
    )
    overflow = any_of(overflows_unsigned(F.col(c), 16) for c in count_cols)
    return downcast_df.select(
        "role",
        "id",
        "year_u8",
        *(f"{c}_u16" for c in count_cols),
        overflow.alias("count_wrapped"),
    )


WEIGHTED_MATRIX_SQL = f"""
WITH {COUNTED_CLICKS}
SELECT role, id,
    [app, device, os, channel, hour, day, qty, ip_app_count, ip_app_os_count]::DOUBLE[] AS features,
    label, (1 + 169 * label)::DOUBLE AS weight
FROM counted
"""


def assemble_weighted_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the basic boosted model's feature matrix with labels and class weights."""
    return export_matrix(
        read_click_logs(spark, data_dir), BOOST_BASIC, scratch_folder(spark)
    )


_VOCABULARY_TEMPLATE = """SELECT '{0}' AS input_name, max({0})::BIGINT + 1 AS vocabulary_size,
    count(DISTINCT {0}) AS distinct_values FROM counted"""
VOCABULARY_SIZES_SQL = f"""
WITH {COUNTED_CLICKS}
{" UNION ALL ".join(map(_VOCABULARY_TEMPLATE.format, BASIC.predictors))}
"""


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the embedding table size for each of the neural network's ten inputs."""
    clicks_df = filter_valid_clicks(
        read_click_logs(spark, data_dir).pooled()
    ).withColumns(time_parts())
    return profiling.vocabulary_sizes(clicks_df, BASIC.plain, BASIC.features)


CLASS_BALANCE_SQL = f"""
WITH {POOLED_LOGS}
SELECT name AS role, count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives, avg(label) AS positive_rate,
    negatives / nullif(positives, 0) AS balancing_weight
FROM (VALUES ('train'), ('holdout'), ('all')) AS names(name)
LEFT JOIN pooled ON name IN (pooled.role, 'all')
GROUP BY name
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class imbalance of each labelled log to help choose a class weight."""
    return profiling.class_balance(
        train=read_table(spark, data_dir, "train_clicks"),
        holdout=read_table(spark, data_dir, "holdout_clicks"),
    )


COLUMN_PROFILE_SQL = f"""
WITH {POOLED_LOGS}, featured AS (
    SELECT role, ip, app, device, os, channel, hour, day, label AS is_attributed,
        count(*) OVER (PARTITION BY ip, day, hour) AS qty,
        count(*) OVER (PARTITION BY ip, app) AS ip_app_count
    FROM pooled
)
SELECT role, column_name, count(*) AS row_count, count(x) AS non_null, min(x) AS min_value,
    max(x) AS max_value
FROM featured UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (role))))
GROUP BY ALL
"""


def profile_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's row count, non-null count and range by role to detect data drift."""
    features_df = PROFILED.add_to(read_click_logs(spark, data_dir).pooled())
    features_df = features_df.withColumnRenamed("label", "is_attributed")
    return profiling.profile_columns(
        features_df, [*PROFILED.predictors, "is_attributed"]
    )
