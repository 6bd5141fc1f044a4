import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickodds.llm.isolation_forest import IsolationForest, average_path_length
from clickodds.llm.quality import (
    ForestSettings,
    drop_low_quality,
    fit_quality_model,
    compute_rule_statistics,
)
from clickodds.llm.queries import quality_verdicts
from clickodds.session import create_small_df
from clickodds.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    make_documents,
    prose,
    spaced_words,
    windows,
    words,
)
from tests.support import data_dir, rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SMALL_FOREST = ForestSettings(trees=40)
CLEAN_TEXTS = [prose(150 + seed, seed).capitalize() + "." for seed in range(60)]


def reference_quality_metrics(text):
    tokens = spaced_words(text)
    lines = list(filter(spaced_words, (text or "").split("\n")))
    ngrams = windows(tokens, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def make_quality_labels(spark, labels):
    return create_small_df(spark, labels, "doc_id bigint, quality int")


def test_rule_statistics_match_reference_implementation(spark):
    repeated_ngram_texts = [f"a b c d e {prose(gap, 1)} a b c d e" for gap in (39, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repeated_ngram_texts,
        *repeated_ngram_texts,
        prose(9, 1),
        prose(10, 1),
        prose(50_000, 2),
        "a a a a a a",
    ]
    actual = rows(
        compute_rule_statistics(with_edge_cases(make_documents(spark, texts))),
        "doc_id",
        *BASE_COLUMNS,
    )
    assert actual == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_isolation_forest_scores_outliers_above_inliers():
    points = np.random.default_rng(0).normal(size=(500, 3))
    forest = IsolationForest.fit(points, trees=50, rows_per_tree=128, seed=0)
    inlier_score, edge_score, outlier_score, extreme_score = forest.scores(
        np.outer([0, 2, 5, 50], np.ones(3))
    )
    assert inlier_score < 0.45 < 0.6 < edge_score < outlier_score < extreme_score
    assert np.median(forest.scores(points)) == pytest.approx(0.45, abs=0.07)
    assert average_path_length(256) == pytest.approx(10.2487, abs=1e-4)


def test_drops_low_quality_patterns_absent_from_labels(spark):
    # The low-quality texts are synthetic.
    uppercase_text = "!! ".join(words(200, 3)).upper()
    low_quality_texts = [
        " | ".join(words(200, 1)),
        "### ".join(words(200, 2)),
        uppercase_text,
    ]
    docs = make_documents(spark, [*CLEAN_TEXTS, *low_quality_texts, None, "too short"])
    docs = with_edge_cases(docs.union(docs.filter("doc_id = 0")))
    labels = [
        *((n, 1) for n in range(50)),
        (60, 0),
        (60, 1),
        (61, None),
        (None, 0),
        (999, 0),
    ]
    filtered_df = drop_low_quality(
        docs, make_quality_labels(spark, labels), SMALL_FOREST
    )
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == [(0,), *((n,) for n in range(60))]


@pytest.mark.parametrize(
    "texts", [[], [None], CLEAN_TEXTS[:1], CLEAN_TEXTS[:1] * 5, CLEAN_TEXTS]
)
def test_retains_clean_documents_without_labels(spark, texts):
    filtered_df = drop_low_quality(
        make_documents(spark, texts), make_quality_labels(spark, []), SMALL_FOREST
    )
    assert len(rows(filtered_df)) >= 0.95 * len(list(filter(None, texts)))


def test_quality_model_generalizes_to_held_out_labels(spark):
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    statistics = compute_rule_statistics(
        read_table(spark, data_dir("sf0.1"), "documents")
    )
    predictions = fit_quality_model(statistics, labels.filter("doc_id % 2 = 0")).judge(
        statistics
    )
    holdout_df = predictions.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    retention_by_label = dict(
        rows(holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05


def test_quality_query_rejects_documents_that_fail_base_rules(spark):
    result_df = quality_verdicts(spark, data_dir("sf0.001"))
    texts = rows(read_table(spark, data_dir("sf0.001"), "documents"), "doc_id", "text")
    assert rows(result_df, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in texts
    ]
    assert (True, True) not in rows(result_df, "base_failed", "kept")
