"""Substring deduplication across documents using difference-cover sampling.

A difference cover modulo ``v`` is a set of residues whose differences give every residue. For any
two positions, some shift below ``v`` maps both into the cover (Burkhardt and Kärkkäinen 2003).
Two identical windows of ``w`` words therefore share an anchor of ``w - v + 1`` words that starts at
a cover position in both documents, so only those positions need to be hashed and shuffled. Shared
anchors are candidate matches, which are verified by comparing the full windows around them.

Windows are compared by 128-bit fingerprints. Each batch emits only one unsalted row per
fingerprint, so even a passage that appears in every document does not create a hot key.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickodds.llm.batches import (
    Columns,
    count_per_segment,
    range_mask,
    map_batches,
    counts_to_offsets,
    run_start_mask,
    to_binaries,
    to_lists,
)
from clickodds.llm.corpus import select_texts
from clickodds.llm.words import Words, hash_runs, mix64, hash_with_tags
from clickodds.operators.skew import join_skewed
from clickodds.sources.scratch import materialize

# Perfect difference sets (Singer 1938), keyed by period. These covers are minimal.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, stop: bigint>>"
)


@dataclass(frozen=True)
class AnchorScheme:
    """Selects the sparsest difference cover whose anchors span at least a third of the window."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period == 1 or 3 * period <= 2 * self.window
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: Words) -> np.ndarray:
        cover_mask = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = words.windows(self.anchor)
        return starts[cover_mask[words.place_of(starts) % self.period]]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalization. Matches are computed on
    the original input, and repeats within a single document are kept. Returns one row per document
    with the remaining ``text`` (whitespace preserved), ``n_words``, ``n_removed`` and the
    ``removed`` word ranges. Nothing is removed from empty, null or short texts. Rows with the same
    id are deduplicated, keeping the lexicographically greatest text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    anchoring = AnchorScheme(window)
    texts_df = _deduplicate_by_id(select_texts(docs))
    duplicates_df = _find_exact_duplicates(select_texts(docs))

    anchors_df = map_batches(
        texts_df.join(duplicates_df, "doc_id", "left_anti"),
        partial(_anchor_rows, anchoring),
        "key bigint, doc_id bigint, start int, is_shared boolean",
    )
    has_duplicate_key = F.count("doc_id").over(Window.partitionBy("key")) > 1
    shared_df = _starts_by_document(
        anchors_df.withColumn("found", F.col("is_shared") | has_duplicate_key)
    )

    windows_df = map_batches(
        texts_df.join(shared_df, "doc_id"),
        partial(_window_rows, anchoring),
        "key bigint, second_key bigint, doc_id bigint, start int, is_later boolean",
    )
    row_num = F.row_number().over(
        Window.partitionBy("key", "second_key").orderBy("doc_id")
    )
    repeated_df = _starts_by_document(
        windows_df.withColumn("found", F.col("is_later") | (row_num > 1))
    )

    flagged_df = texts_df.join(repeated_df, "doc_id", "left").join(
        duplicates_df, "doc_id", "left"
    )
    return map_batches(flagged_df, partial(_remove_windows, window), RESULT_SCHEMA)


def _deduplicate_by_id(texts_df: DataFrame) -> DataFrame:
    """Keep one row per id. This is the only shuffle of the texts, reused by all three passes."""
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text")))
    return (
        texts_df.repartition("doc_id")
        .withColumn("nth", row_num)
        .filter("nth = 1")
        .drop("nth")
    )


def _find_exact_duplicates(texts_df: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier texts, whose windows can all be removed without a search.

    Ids with multiple distinct texts are excluded from this fast path.
    """
    digests_by_id_df = (
        texts_df.select("doc_id", F.unhex(F.sha2("text", 256)).alias("own"))
        .groupBy("doc_id")
        .agg(F.min("own").alias("digest"), F.max("own").alias("last"))
    )
    digests_df = materialize(digests_by_id_df.filter("digest = last").drop("last"))
    groups_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    members_df = join_skewed(
        digests_df, materialize(groups_df.filter("n > 1")), ["digest"]
    )
    return materialize(
        members_df.filter("doc_id > first").selectExpr("doc_id", "true AS is_copy")
    )


def _starts_by_document(df: DataFrame) -> DataFrame:
    return (
        df.filter("found")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )


def _anchor_rows(anchoring: AnchorScheme, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    starts = anchoring.anchors(words)
    key = hash_runs(words.hashes(), starts, starts + anchoring.anchor)
    columns, is_later = _deduplicate_within_batch(batch, words, starts, {"key": key})
    return {**columns, "is_shared": is_later | np.roll(is_later, -1)}


def _window_rows(anchoring: AnchorScheme, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    hashes = words.hashes()
    anchors = _match_listed_runs(
        batch, words, hashes, anchoring.anchors(words), anchoring.anchor
    )
    is_candidate = range_mask(
        np.maximum(anchors - anchoring.period + 1, 0), anchors + 1, len(words)
    )
    starts = words.windows(anchoring.window)
    starts = starts[is_candidate[starts]]
    keys = {
        "key": hash_runs(hashes, starts, starts + anchoring.window),
        "second_key": hash_runs(
            words.hashes(seed=1), starts, starts + anchoring.window
        ),
    }
    columns, is_later = _deduplicate_within_batch(batch, words, starts, keys)
    return {**columns, "is_later": is_later}


def _deduplicate_within_batch(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, keys: dict[str, np.ndarray]
) -> tuple[Columns, np.ndarray]:
    """Return one row per key and document, flagging keys that a lower id in the batch also has.

    Flagged rows are known duplicates, so their keys are salted with the document id to avoid skew.
    """
    doc_ids = batch["doc_id"].to_numpy()[words.text_of[starts]]
    order = np.lexsort([doc_ids, *keys.values()])
    order = order[
        run_start_mask(doc_ids[order], *(key[order] for key in keys.values()))
    ]
    is_later = ~run_start_mask(*(key[order] for key in keys.values()))
    salt = np.where(is_later, mix64(doc_ids[order]), 0)
    salted_keys = {
        name: (key[order] ^ salt).view(np.int64) for name, key in keys.items()
    }
    return {
        **salted_keys,
        "doc_id": doc_ids[order],
        "start": words.place_of(starts[order]),
    }, is_later


def _match_listed_runs(
    batch: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    starts: np.ndarray,
    size: int,
) -> np.ndarray:
    """Filter ``starts`` to n-grams that match one listed in their document's ``starts`` column."""
    doc_indices = batch["starts"].value_parent_indices().to_numpy()
    listed_starts = words.offsets[doc_indices] + batch["starts"].flatten().to_numpy()
    keys = hash_with_tags(
        hash_runs(hashes, starts, starts + size), words.text_of[starts]
    )
    in_listed_doc = np.isin(words.text_of[starts], doc_indices)
    listed_keys = keys[np.searchsorted(starts, listed_starts)]
    return starts[in_listed_doc][np.isin(keys[in_listed_doc], listed_keys)]


def _remove_windows(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    starts = words.windows(window)
    is_exact_duplicate = batch["is_copy"].is_valid().to_numpy(zero_copy_only=False)
    duplicate_starts = np.concatenate(
        [
            starts[is_exact_duplicate[words.text_of[starts]]],
            _match_listed_runs(batch, words, words.hashes(), starts, window),
        ]
    )
    is_removed = range_mask(duplicate_starts, duplicate_starts + window, len(words))

    removed_indices = np.flatnonzero(is_removed)
    is_range_start = run_start_mask(
        removed_indices - np.arange(len(removed_indices)),
        words.text_of[removed_indices],
    )
    first = removed_indices[is_range_start]
    last = removed_indices[np.roll(is_range_start, -1)]
    ranges = pa.StructArray.from_arrays(
        [words.place_of(first), words.place_of(last) + 1], ["start", "stop"]
    )
    is_removed_byte = range_mask(words.starts[first], words.stops[last], len(words.raw))
    is_removed_byte[words.text_bytes[1:] - 1] = True
    lengths = np.diff(words.text_bytes) - count_per_segment(
        is_removed_byte, words.text_bytes
    )
    cleaned_texts = to_binaries(
        np.frombuffer(words.raw, np.uint8)[~is_removed_byte], counts_to_offsets(lengths)
    )
    return {
        "doc_id": batch["doc_id"],
        "text": cleaned_texts.view(pa.large_string()),
        "n_words": words.counts,
        "n_removed": count_per_segment(is_removed, words.offsets),
        "removed": to_lists(ranges, np.searchsorted(first, words.offsets)),
    }
