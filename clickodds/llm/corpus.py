"""Helpers for selecting document text and filtering documents by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickodds.operators.skew import fits_broadcast
from clickodds.sources.scratch import materialize


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def keep_documents(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids_to_keep``."""
    return _filter_by_id(docs, ids_to_keep, "left_semi")


def drop_documents(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is null or in ``ids_to_drop``."""
    return _filter_by_id(drop_null_ids(docs), ids_to_drop, "left_anti")


def _filter_by_id(docs: DataFrame, filter_ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``, broadcasting small id sets to avoid shuffling the text."""
    ids = materialize(filter_ids.select("doc_id").distinct())
    ids = F.broadcast(ids) if fits_broadcast(ids) else ids
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)
