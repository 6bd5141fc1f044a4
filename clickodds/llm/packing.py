"""Pack documents into fixed-length training sequences with little padding.

``chunk_documents`` tokenizes and splits documents, ``assign_sequences`` assigns the chunks to
sequences, and ``assemble_sequences`` concatenates their token ids. Only the length histogram is
collected to the driver. The packing plan built from it has one slot per chunk, and chunks are
matched to slots by their rank when sorted by length.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickodds.llm.batches import (
    Columns,
    expand_runs,
    map_batches,
    counts_to_offsets,
    to_binaries,
)
from clickodds.llm.corpus import select_texts
from clickodds.llm.packing_plan import Plan, plan_sequences
from clickodds.llm.tokenizer import TOKENIZER_BATCH_BYTES, SharedEncoder
from clickodds.operators.ordering import TableOrder
from clickodds.sources.scratch import materialize

# For larger capacities, lengths are rounded up into this many bins to bound the size of the fit.
MAX_BINS = 1024


def chunk_documents(
    docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. Returns ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32).
    An empty or null text yields one chunk containing ``end_id``. Duplicate rows are each chunked.
    """
    chunk_batch = partial(
        _chunk_batch,
        SharedEncoder(docs.sparkSession, vocabulary_file),
        end_id,
        capacity,
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_texts(docs), chunk_batch, schema, TOKENIZER_BATCH_BYTES)


def assign_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    Every row, including duplicates, is assigned exactly once, and chunks are contiguous within a
    sequence. Chunks of equal length fill slots in id order. Other columns are passed through, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if a length
    is not between 1 and ``capacity``.
    """
    n_bins = min(capacity, MAX_BINS)
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = np.zeros(n_bins + 1, np.int64)
    for bin_id, count in (
        materialized.groupBy(F.ceil(length * n_bins / capacity)).count().collect()
    ):
        if bin_id is None:
            raise ValueError(f"{count} pieces have a length outside 1 to {capacity}")
        histogram[bin_id] = count

    ranked = TableOrder(materialized, ["length", "doc_id", "piece"]).numbered(
        "sequence_id"
    )
    plan = plan_sequences(histogram)
    assigned = ranked.withColumn("sequence_id", _sequence_at(plan, rank="sequence_id"))
    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy("doc_id", "piece", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return assigned.withColumn(
        "offset", F.coalesce(F.sum("length").over(preceding_rows), F.lit(0))
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Build each sequence's ``ids`` and ``length``, and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("members"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )


def _chunk_batch(
    encoder: SharedEncoder, end_id: int, capacity: int, batch: pa.RecordBatch
) -> Columns:
    token_ids, offsets = encoder.encode(batch["text"], end_id)
    lengths = np.diff(offsets)
    text_idx, chunk_idx = expand_runs(-(-lengths // capacity))
    starts = np.maximum(chunk_idx * capacity - (-lengths % capacity)[text_idx], 0)
    chunk_offsets = np.append(offsets[text_idx] + starts, len(token_ids))
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "piece": chunk_idx,
        "start": starts,
        "length": np.diff(chunk_offsets),
        "ids": to_binaries(token_ids, chunk_offsets),
    }


def _sequence_at(plan: Plan, rank: str) -> Column:
    """Map the ``rank`` column to a sequence id, with the plan's slots ranked by length."""
    runs, next_sequence = [], 0
    for lengths, count in plan.items():
        runs += [
            (size, next_sequence, copies, count)
            for size, copies in Counter(lengths).items()
        ]
        next_sequence += count
    _, first_sequence, copies, counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    first_rank = counts_to_offsets(copies * counts)

    @F.arrow_udf("bigint")
    def lookup_sequence_id(ranks: pa.Array) -> pa.Array:
        slots = ranks.to_numpy()
        run_idx = np.searchsorted(first_rank, slots, "right") - 1
        return pa.array(
            first_sequence[run_idx] + (slots - first_rank[run_idx]) // copies[run_idx]
        )

    return lookup_sequence_id(rank)
