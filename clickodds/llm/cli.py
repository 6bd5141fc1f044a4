"""Parquet-to-Parquet jobs for the corpus operators: ``python -m clickodds.llm JOB ...``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickodds.cli.options import Job, add_job
from clickodds.llm.decontamination import MatchSettings, drop_contaminated
from clickodds.llm.licenses import scan_licenses
from clickodds.llm.likelihood import TrainingSettings, train_masked_model
from clickodds.llm.line_templates import TemplateTree, drop_recurring_lines
from clickodds.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from clickodds.llm.packing import assemble_sequences, assign_sequences, chunk_documents
from clickodds.llm.page_templates import extract_main_text
from clickodds.llm.quality import drop_low_quality
from clickodds.llm.substrings import remove_repeated_passages
from clickodds.llm.token_files import write_token_files
from clickodds.session import build_session
from clickodds.sources.folders import OutputFolder, publish_table, resolve_latest


def extract(spark: SparkSession, options: Namespace) -> None:
    """Extract the main text of each web page as a document."""
    articles_df = extract_main_text(_read(spark, options.input))
    publish_table(articles_df.withColumnRenamed("page_id", "doc_id"), options.output)


def filter_quality(spark: SparkSession, options: Namespace) -> None:
    """Drop documents that fail the quality rules or do not resemble those labelled high quality."""
    filtered_df = drop_low_quality(
        _read(spark, options.input), _read(spark, options.labels)
    )
    publish_table(filtered_df, options.output)


def dedup_lines(spark: SparkSession, options: Namespace) -> None:
    """Remove boilerplate lines whose templates recur across documents."""
    tree = TemplateTree(min_documents=options.min_documents)
    publish_table(
        drop_recurring_lines(_read(spark, options.input), tree), options.output
    )


def dedup_passages(spark: SparkSession, options: Namespace) -> None:
    """Remove passages that also appear in an earlier document."""
    deduped_df = remove_repeated_passages(_read(spark, options.input), options.words)
    publish_table(deduped_df, options.output)


def dedup_documents(spark: SparkSession, options: Namespace) -> None:
    """Keep one document from each cluster of near duplicates."""
    settings = SimilaritySettings(shingle_words=options.words)
    publish_table(
        drop_near_duplicates(_read(spark, options.input), settings), options.output
    )


def decontaminate(spark: SparkSession, options: Namespace) -> None:
    """Drop documents that contain benchmark text."""
    docs_df = _read(spark, options.input)
    benchmark_df = _read(spark, options.benchmark)
    filtered_df = drop_contaminated(
        docs_df, benchmark_df, MatchSettings(probe_words=options.words)
    )
    publish_table(filtered_df, options.output)


def score(spark: SparkSession, options: Namespace) -> None:
    """Train a masked language model on the documents and score each document."""
    docs_df = _read(spark, options.input)
    model = train_masked_model(docs_df, TrainingSettings(epochs=options.epochs))
    publish_table(model.score(docs_df), options.output)


def licenses(spark: SparkSession, options: Namespace) -> None:
    """Detect the licence family declared in each document."""
    publish_table(scan_licenses(_read(spark, options.input)), options.output)


def pack(spark: SparkSession, options: Namespace) -> None:
    """Tokenize the documents and pack the token ids into training sequences."""
    docs_df = _read(spark, options.input)
    chunks_df = chunk_documents(
        docs_df, options.vocabulary, options.end_id, options.tokens
    )
    publish_table(
        assemble_sequences(assign_sequences(chunks_df, options.tokens)), options.output
    )


def tokenize(spark: SparkSession, options: Namespace) -> None:
    """Tokenize the documents and write the token ids to entropy-coded files."""
    docs_df = _read(spark, options.input)
    with OutputFolder(spark, options.output).publish(
        vocabulary=options.vocabulary
    ) as version_dir:
        write_token_files(
            docs_df, version_dir / "tokens", options.vocabulary, options.end_id
        )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="clickodds.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def register(job_fn: Job) -> ArgumentParser:
        job_parser = add_job(subparsers, job_fn)
        job_parser.add_argument("--input", required=True, help="Parquet table to read")
        return job_parser

    register(extract)
    register(filter_quality).add_argument(
        "--labels", required=True, help="table of doc_id, quality"
    )
    register(dedup_lines).add_argument(
        "--min-documents", type=int, default=TemplateTree.min_documents
    )
    register(dedup_passages).add_argument(
        "--words", type=int, default=50, help="shortest passage"
    )
    register(dedup_documents).add_argument(
        "--words", type=int, default=SimilaritySettings.shingle_words
    )
    decontaminate_parser = register(decontaminate)
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="table of item_id, text"
    )
    decontaminate_parser.add_argument(
        "--words", type=int, default=MatchSettings.probe_words
    )
    register(score).add_argument("--epochs", type=int, default=TrainingSettings.epochs)
    register(licenses)
    pack_parser = register(pack)
    pack_parser.add_argument(
        "--tokens", type=int, default=1024, help="length of a sequence"
    )
    for subparser in (pack_parser, register(tokenize)):
        subparser.add_argument(
            "--vocabulary", required=True, help="JSON file of a tokenizer"
        )
        subparser.add_argument(
            "--end-id", type=int, required=True, help="id after each document"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.run(build_session(), options)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(resolve_latest(spark, path))
