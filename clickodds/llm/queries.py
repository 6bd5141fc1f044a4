"""Queries that run the corpus operators with standard settings, given a session and a data directory.

Each returns its operator's output, or summary metrics and digests of it, for every input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.llm.corpus import select_texts
from clickodds.llm.decontamination import contamination_report, find_contamination
from clickodds.llm.licenses import scan_licenses
from clickodds.llm.likelihood import train_masked_model
from clickodds.llm.line_templates import drop_recurring_lines
from clickodds.llm.near_duplicates import SimilaritySettings, cluster_near_duplicates
from clickodds.llm.packing import assign_sequences, chunk_documents
from clickodds.llm.page_templates import extract_main_text
from clickodds.llm.quality import fit_quality_model, compute_rule_statistics
from clickodds.llm.substrings import remove_repeated_passages
from clickodds.llm.token_files import read_token_files, write_token_files
from clickodds.llm.tokenizer import vocabulary_path
from clickodds.sources.scratch import scratch_folder
from clickodds.sources.tables import read_table

SEQUENCE_TOKENS = 1024


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to encoded token files, read them back and summarize each document."""
    path = f"{scratch_folder(spark)}/tokens"
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, vocabulary_path("word_bpe_49k.json"), end_id=1)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a sequence of ``SEQUENCE_TOKENS`` tokens."""
    chunks = chunk_documents(
        docs, vocabulary_path("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS
    )
    summarized = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(summarized, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with recurring templates from each document and count the characters removed."""
    docs = select_texts(read_table(spark, data_dir, "documents")).withColumn(
        "before", F.length("text")
    )
    n_chars = F.length("text").cast("bigint")
    return drop_recurring_lines(docs).select(
        "doc_id",
        "text",
        n_chars.alias("n_chars"),
        (F.col("before") - n_chars).alias("n_removed_chars"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, excluding the boilerplate from its host's template."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents and summarize each remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    digest = F.sha2(_normalize_whitespace("text"), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize those items."""
    docs = read_table(spark, data_dir, "documents")
    report = contamination_report(
        docs, find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 80% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilaritySettings(shingle_words=4))


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked word model of the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return train_masked_model(docs).score(docs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and isolation forest."""
    statistics = compute_rule_statistics(read_table(spark, data_dir, "documents"))
    model = fit_quality_model(statistics, read_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return model.judge(statistics).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license family declared in each document, if any."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def _normalize_whitespace(text_col: str) -> Column:
    return F.trim(
        F.regexp_replace(
            text_col, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
