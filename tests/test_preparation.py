import math

import pandas as pd
from pyspark.sql import functions as F
from clickodds.operators.preparation import fit_scaler, label_encode, build_imputer
from clickodds.operators.profiling import class_balance, estimate_distinct, fingerprint
from clickodds.plans.featurizing import export_matrix
from clickodds.plans.recipes import BOOST_BASIC
from clickodds.queries.groups import approx_distinct_counts
from clickodds.queries.sequences import next_click_hashed
from clickodds.session import create_small_df
from clickodds.sources.folders import OutputFolder
from tests.samples import click_logs
from tests.support import rows


def test_scaler_never_scales_up_and_treats_nulls_as_zero(spark):
    values = [(0, None, 7), (0, 10, 7), (1, 20, 7)]
    df = create_small_df(spark, values, "narrow int, wide int, constant int")
    scaled_df = fit_scaler(df, df.columns).transform(df)
    assert rows(scaled_df) == [
        (-1 / 3, -1.0, 0.0),
        (-1 / 3, 0.0, 0.0),
        (1 - 1 / 3, 1.0, 0.0),
    ]


def test_imputer_fills_only_selected_columns(spark):
    df = create_small_df(spark, [(None, None)], "label int, gap bigint")
    assert rows(build_imputer(["gap"]).transform(df)) == [(None, 0.0)]


def test_label_encoding_follows_numeric_order(spark):
    df = create_small_df(
        spark, list(enumerate([10, 2, 10, 33, None])), "id int, app int"
    )
    encoded = rows(label_encode(df, ["app"]), "id", "app_code")
    assert [code for _, code in encoded] == [1, 0, 1, 2, None]


def test_class_balance_handles_empty_log(spark):
    log_df = create_small_df(spark, [(0,), (0,), (0,), (1,)], "is_attributed int")
    assert rows(class_balance(full=log_df, empty=log_df.limit(0))) == [
        ("all", 1, 3, 0.25, 3.0),
        ("empty", 0, 0, None, None),
        ("full", 1, 3, 0.25, 3.0),
    ]


def test_fingerprint_depends_on_content_not_partitioning(spark):
    df = spark.range(100)
    assert fingerprint(df) == fingerprint(df.repartition(3))
    assert fingerprint(df) != fingerprint(spark.range(1, 101))


def test_exported_matrix_includes_predictor_metadata(spark, output):
    export_matrix(click_logs(spark), BOOST_BASIC, output)
    version = OutputFolder(spark, f"{output}/matrix").latest()
    predictors = version.note["predictors"]
    assert predictors["categorical"] == predictors["names"][:5]
    assert len(spark.read.parquet(version / "rows/role=test").first().features) == 9


def test_distinct_estimate_is_accurate_at_high_cardinality_and_zero_for_nulls(spark):
    df = spark.range(400_000).withColumn("unknown", F.lit(None).cast("int"))
    id_estimate, null_estimate = df.agg(
        estimate_distinct("id"), estimate_distinct("id", "unknown")
    ).first()
    assert math.isclose(id_estimate, 400_000, rel_tol=0.03)
    assert null_estimate == 0
