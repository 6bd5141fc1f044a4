from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickodds.operators.metrics import approx_roc_auc, auc_from_score_ranges, roc_auc
from clickodds.session import create_small_df
from tests.support import pairwise_auc, rows


@pytest.fixture(scope="module")
def scores():
    rng = np.random.default_rng(1)
    label = (rng.random(3000) < 0.2).astype(int)
    signal = rng.normal(label)
    distributions = {
        "smooth": 1 / (1 + np.exp(-signal)),
        "tied": np.clip(signal.round(), 0, 2) / 2,
        "near_zero": np.exp(signal - 60),
        "near_one": 1 - np.exp(-signal - 30),
        "crowded": 0.3 + signal * 1e-9,
    }
    pdfs = (
        pd.DataFrame({"shape": name, "label": label, "pred": p})
        for name, p in distributions.items()
    )
    return pd.concat(pdfs)


def reference_auc_by_shape(scores):
    return {
        name: pairwise_auc(group["label"], group["pred"])
        for name, group in scores.groupby("shape")
    }


def test_exact_auc_matches_pairwise_reference(spark, scores, many_tasks):
    auc_df = roc_auc(spark.createDataFrame(scores), ["shape"])
    assert dict(rows(auc_df, "shape", "auc")) == pytest.approx(
        reference_auc_by_shape(scores), abs=1e-14
    )


def test_exact_auc_is_invariant_to_increasing_transform(spark, scores, many_tasks):
    df = spark.createDataFrame(scores).where("shape = 'smooth'")
    assert rows(roc_auc(df, [], F.log("pred") * 3)) == rows(roc_auc(df, []))


def test_approx_auc_stays_within_tolerance_when_bins_are_too_coarse(spark, scores):
    auc_df = approx_roc_auc(spark.createDataFrame(scores), ["shape"])
    assert dict(rows(auc_df, "shape", "auc")) == pytest.approx(
        reference_auc_by_shape(scores), abs=0.001
    )
    assert auc_df.count() == 5


@pytest.mark.parametrize("measure", [roc_auc, approx_roc_auc])
def test_auc_is_null_for_single_class(spark, measure):
    negatives = [("a", 0, 0.1), ("a", 0, 0.2)]
    df = create_small_df(spark, negatives, "model string, label int, pred double")
    assert rows(measure(df, ["model"])) == [("a", 0, 2, None)]


def test_auc_handles_pair_counts_exceeding_64_bits(spark):
    trillion = 10**12
    ranges = [
        (0, 0, trillion, Decimal(0)),
        (1, trillion, trillion, Decimal(trillion**2)),
    ]
    schema = "range int, positives bigint, negatives bigint, points decimal(38, 0)"
    assert (
        auc_from_score_ranges(create_small_df(spark, ranges, schema), [], "range")
        .first()
        .auc
        == 0.75
    )
