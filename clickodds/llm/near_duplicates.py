"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) and exact verification.

Exact duplicates are collapsed first. The remaining documents are hashed into one bucket per sketch
band, verified against a few pivots in each bucket, and merged into connected components. This
resolves small buckets, as well as large ones whose members all end up in one component.

A large bucket with several components is usually caused by a shared passage. Its documents are
regrouped by their rarest shingles, at least one of which any two similar documents must share
(prefix filtering), and verified against more pivots until each group is a single component or is
exhausted. Buckets are therefore never truncated and no match within them is lost, while documents
already in the same component are never compared.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickodds.llm.batches import Columns, map_batches, repeats, to_lists
from clickodds.llm.components import connected_components
from clickodds.llm.corpus import drop_documents, keep_documents, select_texts
from clickodds.llm.sketches import fast_sketches, shingle_overlaps
from clickodds.llm.words import (
    NON_WHITESPACE_LOWER,
    Words,
    hash_runs,
    mix64,
    hash_with_tags,
)
from clickodds.operators.skew import join_skewed
from clickodds.sources.scratch import materialize

# In groups up to this size, every member is a pivot.
SMALL_GROUP_SIZE = 8
# Spark only applies a per-group row limit before the shuffle if the limit is at most 1000.
MAX_PIVOTS = 512
SKETCH_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling, LSH and threshold settings for near-duplicate detection.

    Documents match if their shingle sets have a Jaccard similarity of at least ``min_percent``.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is
    treated as one shingle. With the default bands, the false negative rate is about one in eight
    million at exactly 80% similarity, and one in ten billion at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_width: int = 5

    def reach(self, max_overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size``, given ``max_overlap``."""
        return F.floor(
            max_overlap * (100 + self.min_percent) / self.min_percent
        ) - F.col("size")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component), and ``kept``, which is true if that id is the row's own.

    Texts with no words, including nulls, match nothing. Rows with a duplicate id each produce an
    output row, and matches on any of their texts count for that id.
    """
    texts = select_texts(docs)
    sketches = materialize(
        map_batches(
            texts.withColumn("digest", F.unhex(F.sha2("text", 256))),
            partial(_sketch_rows, similarity),
            "doc_id bigint, digest binary, size bigint, buckets array<bigint>",
            SKETCH_BATCH_BYTES,
        )
    )
    rank = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
    deduped = materialize(
        sketches.filter("size > 0").withColumn("nth", rank).filter("nth = 1")
    )
    components = _find_components(deduped, texts, similarity).withColumnRenamed(
        "doc_id", "original"
    )
    components_by_digest = deduped.select(
        "digest", F.col("doc_id").alias("original")
    ).join(components, "original", "left")
    component_id = F.coalesce("component_id", "original", "doc_id")
    return join_skewed(
        sketches.drop("buckets"), components_by_digest, ["digest"], "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest ``doc_id`` in each cluster."""
    return drop_documents(
        docs, cluster_near_duplicates(docs, similarity).filter("NOT kept")
    )


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find the connected components of the verified matches.

    For each group member, ``size`` is its shingle count, ``skipped`` is the number of its shingles
    rarer than the group's, and ``reach`` is the largest set size it can match using the rest.
    """
    members = _unresolved_groups(
        sketches.select(
            F.explode("buckets").alias("group"),
            "doc_id",
            "size",
            F.lit(0).alias("skipped"),
            similarity.reach(F.col("size")).alias("reach"),
            F.col("doc_id").alias("component_id"),
        )
    )
    texts = materialize(keep_documents(texts, members).distinct())
    pairs, members = _pair_with_pivots(members, 1)
    components = connected_components(_verify_pairs(pairs, texts, similarity))
    if members.isEmpty():
        return components

    unresolved = keep_documents(
        texts, _unresolved_groups(_assign_components(members, components))
    )
    members = _rare_shingle_groups(unresolved, similarity)
    n_pivots = 1
    while not (
        members := _unresolved_groups(_assign_components(members, components))
    ).isEmpty():
        pairs, members = _pair_with_pivots(members, n_pivots)
        if not (
            edges := materialize(_verify_pairs(pairs, texts, similarity))
        ).isEmpty():
            components = connected_components(components.union(edges))
        if members.isEmpty():
            break
        n_pivots = min(32 * n_pivots, MAX_PIVOTS)
    return components


def _assign_components(members: DataFrame, components: DataFrame) -> DataFrame:
    unlabeled = members.select("group", "doc_id", "size", "skipped", "reach")
    labeled = unlabeled.join(components, "doc_id", "left")
    return materialize(
        labeled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )


def _unresolved_groups(members: DataFrame) -> DataFrame:
    """Return members of multi-component groups whose set sizes allow a match within the group."""
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("n_members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min("component_id").alias("first_class"),
        F.max("component_id").alias("last_class"),
    )
    unresolved = materialize(group_stats.filter("first_class < last_class"))
    size_filter = "size <= most_reach AND reach >= least_size"
    return materialize(join_skewed(members, unresolved, ["group"]).filter(size_filter))


def _pair_with_pivots(members: DataFrame, n_pivots: int) -> tuple[DataFrame, DataFrame]:
    """Pair ``n_pivots`` pivots per group with the group's members in other components.

    Returns the candidate pairs and the remaining non-pivot members. A single pivot is the most
    typical member, which is likely to match many others. Multiple pivots are drawn first from
    outside the group's main component, so that a few outliers are handled in one iteration.
    """
    large_groups = members.filter(F.col("n_members") > max(SMALL_GROUP_SIZE, n_pivots))
    in_main_component = (F.col("component_id") == F.col("first_class")) & F.lit(
        n_pivots > 1
    )
    window = Window.partitionBy("group").orderBy(
        in_main_component, "skipped", "size", "doc_id"
    )
    ranked = large_groups.withColumn("nth", F.row_number().over(window))
    top_ranked = materialize(ranked.filter(F.col("nth") <= n_pivots).drop("nth"))
    pivots = members.filter(
        F.col("n_members") <= max(SMALL_GROUP_SIZE, n_pivots)
    ).union(top_ranked)
    pivots = pivots.selectExpr(
        "group", "struct(doc_id, size, reach, component_id) AS pivot"
    )
    pairs = (
        join_skewed(members, pivots, ["group"])
        .filter(
            "component_id != pivot.component_id AND size <= pivot.reach AND pivot.size <= reach"
        )
        .select(
            F.least("doc_id", "pivot.doc_id").alias("one"),
            F.greatest("doc_id", "pivot.doc_id").alias("other"),
        )
    )
    return materialize(pairs.distinct()), large_groups.join(
        top_ranked, ["group", "doc_id"], "left_anti"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def filter_matches(batch: pa.RecordBatch) -> Columns:
        text_columns = batch["one_text"], batch["other_text"]
        intersection, union = shingle_overlaps(*text_columns, similarity.shingle_words)
        is_match = 100 * intersection >= similarity.min_percent * union
        return {side: batch[side].filter(is_match) for side in ("one", "other")}

    joined = pairs
    for side in ("one", "other"):
        joined = join_skewed(
            joined, texts.toDF(side, f"{side}_text"), [side], skewed_like=pairs
        )
    return map_batches(joined, filter_matches, "one bigint, other bigint")


def _rare_shingle_groups(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Group documents by each shingle that could be the rarest one they share with a match."""

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, text_idx, sizes = _shingle_sets(
            batch["text"], similarity.shingle_words
        )
        doc_ids = batch["doc_id"].take(text_idx)
        return {
            "group": shingles.view(np.int64),
            "doc_id": doc_ids,
            "size": sizes[text_idx],
        }

    schema = "group bigint, doc_id bigint, size bigint"
    shingles = materialize(map_batches(texts, explode_shingles, schema))
    shared_shingles = materialize(shingles.groupBy("group").count().filter("count > 1"))
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("count"), "group"
    )
    remaining = F.col("remaining").cast("bigint")
    return (
        join_skewed(shingles, shared_shingles, ["group"])
        .withColumn("remaining", F.row_number().over(frequency_window))
        .filter(100 * remaining >= similarity.min_percent * F.col("size"))
        .withColumns(
            {"skipped": F.col("size") - remaining, "reach": similarity.reach(remaining)}
        )
    )


def _shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their text indices, and the set sizes."""
    words = Words(texts, NON_WHITESPACE_LOWER)
    starts, stops = words.shingles(shingle_words)
    shingles = hash_runs(words.hashes(), starts, stops)
    text_idx = words.text_of[starts]
    is_new = ~repeats(hash_with_tags(shingles, text_idx))[0]
    return (
        shingles[is_new],
        text_idx[is_new],
        np.bincount(text_idx[is_new], minlength=len(texts)),
    )


def _sketch_rows(similarity: SimilaritySettings, batch: pa.RecordBatch) -> Columns:
    n_bands = similarity.bands
    width = similarity.band_width
    shingles, text_idx, sizes = _shingle_sets(batch["text"], similarity.shingle_words)
    sketches = fast_sketches(shingles, text_idx, len(sizes), n_bands * width)
    band_idx = np.arange(len(sizes) * n_bands)
    band_hashes = hash_runs(
        mix64(sketches.ravel()), band_idx * width, (band_idx + 1) * width
    )
    buckets = hash_with_tags(band_hashes, band_idx % n_bands)
    return {
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "size": sizes,
        "buckets": to_lists(
            buckets.view(np.int64), np.arange(len(sizes) + 1) * n_bands
        ),
    }
