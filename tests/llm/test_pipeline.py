import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickodds.session import create_small_df
from clickodds.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    make_documents,
    prose,
    words,
)
from tests.support import rows

FOOTER = "Follow us for more stories like this"
ITEM = prose(25, 999)
CLEAN_TEXTS = [f"{prose(90 + n, n)}.\n{prose(90, 100 + n)}." for n in range(40)]
# Synthetic low-quality, duplicate and contaminated documents.
NOISY_TEXTS = {
    40: "### ".join(words(200, 500)),
    41: "$$$ ".join(words(200, 501)),
    42: CLEAN_TEXTS[20],
    43: CLEAN_TEXTS[21].replace(".", " indeed.", 1),
    44: f"{prose(90, 502)} {ITEM}.\n{prose(90, 503)}.",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: f"{text}\n{FOOTER}" if n < 10 else text for n, text in enumerate(CLEAN_TEXTS)
    }
    docs = make_documents(
        spark,
        texts
        | NOISY_TEXTS
        | dict(enumerate(EDGE_CASE_TEXTS[:4] + EDGE_CASE_TEXTS[5:], 50)),
    )
    docs = with_edge_cases(docs.union(docs.filter("doc_id = 3")))
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(41)]
    tables = {
        "documents": docs.withColumn("n_chars", F.length("text")),
        "labels": create_small_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_df(spark, [(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs, dropped_ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids_by_stage[name] = {
            doc_id
            for (doc_id,) in set(rows(docs, "doc_id")) - set(rows(output_df, "doc_id"))
        }
        docs = output_df
    assert dropped_ids_by_stage == {
        "quality_rules": {None, 40, 41, *range(50, 58)},
        "line_dedup": set(),
        "near_dedup": {42, 43},
        "decontamination": {44},
    }
    texts = [f"{CLEAN_TEXTS[0]}\n{FOOTER}", *CLEAN_TEXTS[1:]]
    expected = [(n, texts[n], len(texts[n])) for n in sorted([*range(40), 3])]
    assert rows(docs, "doc_id", "text", "n_chars") == expected


def test_pipeline_packs_exactly_the_retained_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert rows(packed_df.filter("piece = 0"), "doc_id") == [
        (n,) for n in sorted([*range(40), 3])
    ]
    assert packed_df.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 0")
    assert stage(spark, empty_df, folder).collect() == [], name
