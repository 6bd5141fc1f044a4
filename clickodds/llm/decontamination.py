"""Benchmark contamination detection using a prefix-filtered set similarity join (Xiao et al. 2008).

Benchmark items are split into probes. A probe matches a document window of the same length that
contains enough of its shingles. If a probe has ``n`` shingles and requires an overlap of ``t``,
every match contains one of its ``n - t + 1`` rarest shingles, so only those are used as join keys.
Length and positional filters prune the candidates, and the rest are verified against their words.

The corpus is scanned once and never shuffled. A bounded-size prefilter, with false positives but no
false negatives, keeps only regions dense in benchmark shingles. The benchmark can be of any size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickodds.llm.batches import (
    Columns,
    expand_runs,
    map_batches,
    counts_to_offsets,
    to_lists,
)
from clickodds.llm.corpus import drop_documents, select_texts
from clickodds.llm.words import ALPHANUMERIC_LOWER, Words, hash_runs
from clickodds.operators.skew import join_skewed
from clickodds.session import shared
from clickodds.sources.scratch import materialize

CELLS_PER_PROBE = 256
MAX_FILTER_CELLS = 2**25


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark probes against documents.

    Probes are an item's n-grams of ``probe_words`` words, or the whole item if it is shorter. Words
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match contains
    at least ``min_percent`` of the probe's distinct shingles of ``shingle_words`` words.
    """

    probe_words: int = 10
    shingle_words: int = 3
    min_percent: int = 80

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.probe_words and 1 <= self.min_percent <= 100
        ):
            raise ValueError(
                "shingles must fit into probes, and min_percent lie in 1 to 100"
            )


@dataclass(frozen=True)
class ContaminationMatches:
    """Contamination search results. Matches are stored once per probe, even if items share it.

    ``matches`` has ``doc_id``, ``start`` and ``length`` (in words), ``probe``, ``containment`` and
    ``is_verbatim`` (the same words in the same order). ``items`` has ``probe`` and ``item_id``
    (cast to string).
    """

    matches: DataFrame
    items: DataFrame


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> ContaminationMatches:
    """Find all matches of the ``benchmark`` items (``item_id``, ``text``) in ``docs``.

    Null texts and texts without words never match. Duplicate rows on either side count once.
    Items with a null id are still matched.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    schema = (
        "item_id string, probe string, length int, width int, shingles array<bigint>"
    )
    item_probes = materialize(
        map_batches(items, partial(_probe_rows, matching), schema)
    )
    probes = materialize(
        item_probes.select(
            "probe", "length", "width", F.array_distinct("shingles").alias("set")
        )
        .distinct()
        .withColumn("needed", F.ceil(F.size("set") * matching.min_percent / 100))
    )
    hits = _dense_hits(select_texts(docs), probes, matching)
    candidates = join_skewed(
        hits, materialize(_probe_prefixes(probes, hits)), ["shingle"]
    ).filter(
        (F.col("n_words") - F.col("width") + 1 >= F.col("needed"))
        & (F.least("remaining", "nearby") >= F.col("needed"))
    )
    return ContaminationMatches(
        materialize(_verify_candidates(candidates)),
        item_probes.select("probe", "item_id"),
    )


def contamination_report(
    docs: DataFrame, contamination: ContaminationMatches
) -> DataFrame:
    """Return contamination metrics for each row of ``docs``.

    The metrics are ``n_words``, ``n_hit`` (words covered by verbatim matches), the sorted
    ``item_ids`` of those matches, ``contaminated`` (whether there is a verbatim match) and the
    maximum ``containment`` of any match, or 0. Rows with the same id share their match results.
    """
    verbatim = contamination.matches.filter("is_verbatim")
    positions = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    hit_words = verbatim.select("doc_id", positions.alias("place")).groupBy("doc_id")
    probes = verbatim.select("doc_id", "probe")
    items = join_skewed(
        probes.distinct(), contamination.items, ["probe"], skewed_like=probes
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    match_stats = (
        contamination.matches.groupBy("doc_id")
        .agg(F.max("containment").alias("containment"))
        .join(hit_words.agg(F.count_distinct("place").alias("n_hit")), "doc_id", "left")
        .join(items.groupBy("doc_id").agg(item_ids), "doc_id", "left")
    )
    word_counts = map_batches(
        select_texts(docs), _word_counts, "doc_id bigint, n_words bigint"
    )
    return word_counts.join(match_stats, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    verbatim_only: bool = True,
) -> DataFrame:
    """Drop documents with a verbatim match, or with any match if ``verbatim_only`` is false."""
    matches = find_contamination(docs, benchmark, matching).matches
    return drop_documents(
        docs, matches.filter("is_verbatim") if verbatim_only else matches
    )


def _probe_rows(matching: MatchSettings, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], ALPHANUMERIC_LOWER)
    starts, stops = words.shingles(matching.probe_words)
    widths = np.minimum(stops - starts, matching.shingle_words)
    shingle_counts = stops - starts - widths + 1
    probe_indices, positions = expand_runs(shingle_counts)
    shingle_starts = starts[probe_indices] + positions
    shingles = hash_runs(
        words.hashes(), shingle_starts, shingle_starts + widths[probe_indices]
    )
    return {
        "item_id": batch["item_id"].take(words.text_of[starts]),
        "probe": words.phrases(starts, stops),
        "length": stops - starts,
        "width": widths,
        "shingles": to_lists(
            shingles.view(np.int64), counts_to_offsets(shingle_counts)
        ),
    }


def _dense_hits(
    texts: DataFrame, probes: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Return every corpus shingle that could be part of a match, with its surrounding words.

    Each filter cell stores the minimum overlap required by any probe with a shingle in that cell.
    """
    num_probes, widths = probes.agg(F.count("*"), F.collect_set("width")).first()
    num_cells = min(1 << (CELLS_PER_PROBE * num_probes).bit_length(), MAX_FILTER_CELLS)
    occupied_cells = (
        probes.select(
            F.explode("set").alias("shingle"), F.least("needed", F.lit(127)).alias("n")
        )
        .groupBy(F.col("shingle").bitwiseAND(num_cells - 1).cast("int").alias("cell"))
        .agg(F.min("n").cast("tinyint").alias("needed"))
        .toArrow()
    )
    min_overlap = np.zeros(num_cells, np.int8)
    min_overlap[occupied_cells["cell"].to_numpy()] = occupied_cells["needed"].to_numpy()
    schema = "shingle bigint, doc_id bigint, n_words int, at int, nearby int, first int, context string"
    with shared(texts.sparkSession, min_overlap) as overlap_filter:
        scan_batch = partial(
            _hit_rows, overlap_filter, widths or [1], matching.probe_words
        )
        return materialize(map_batches(texts, scan_batch, schema))


def _hit_rows(
    overlap_filter: Broadcast,
    widths: list[int],
    probe_words: int,
    batch: pa.RecordBatch,
) -> Columns:
    words = Words(batch["text"], ALPHANUMERIC_LOWER)
    cells = overlap_filter.value
    hashes, hits = words.hashes(), []
    for width in widths:
        starts = words.windows(width)
        shingles = hash_runs(hashes, starts, starts + width).view(np.int64)
        min_overlap = cells[shingles & (len(cells) - 1)]
        starts = starts[min_overlap > 0]
        shingles = shingles[min_overlap > 0]
        min_overlap = min_overlap[min_overlap > 0]
        context_starts = np.maximum(
            starts + width - probe_words, words.offsets[words.text_of[starts]]
        )
        context_stops = np.minimum(
            starts + probe_words, words.offsets[words.text_of[starts] + 1]
        )
        nearby_counts = np.searchsorted(
            starts, context_stops - width, "right"
        ) - np.searchsorted(starts, context_starts)
        hits.append(
            np.stack([shingles, starts, nearby_counts, context_starts, context_stops])[
                :, nearby_counts >= min_overlap
            ]
        )
    shingles, starts, nearby_counts, context_starts, context_stops = np.concatenate(
        hits, axis=1
    )
    return {
        "shingle": shingles,
        "doc_id": batch["doc_id"].take(words.text_of[starts]),
        "n_words": words.counts[words.text_of[starts]],
        "at": words.place_of(starts),
        "nearby": nearby_counts,
        "first": words.place_of(context_starts),
        "context": words.phrases(context_starts, context_stops),
    }


def _probe_prefixes(probes: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each probe's rarest shingles, with the count ``remaining`` from each one onward."""
    shingles = probes.withColumn("shingle", F.explode("set")).drop("set")
    shingle_counts = join_skewed(
        shingles, hits.groupBy("shingle").count(), ["shingle"], "left"
    )
    frequency_window = Window.partitionBy("probe").orderBy(
        F.desc_nulls_last("count"), "shingle"
    )
    ranked = shingle_counts.withColumn(
        "remaining", F.row_number().over(frequency_window)
    )
    return ranked.filter("remaining >= needed").drop("count")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Compare each probe with every window of the same length that contains the joined shingle."""
    length = F.least("length", "n_words")
    starts = F.sequence(
        F.greatest(F.col("at") + F.col("width") - length, F.lit(0)),
        F.least("at", F.col("n_words") - length),
    )

    def compare_window(start: Column) -> Column:
        offset = start - F.col("first") + 1
        shingles = F.slice("context_shingles", offset, length - F.col("width") + 1)
        return F.struct(
            start.alias("start"),
            F.size(F.array_intersect(shingles, "probe_shingles")).alias("overlap"),
            (F.slice("context_words", offset, length) == F.col("probe_words")).alias(
                "is_verbatim"
            ),
        )

    matches = F.filter(
        F.transform(starts, compare_window),
        lambda match: match.overlap >= F.col("needed"),
    )
    return (
        candidates.withColumn("probe_words", F.split("probe", " "))
        .withColumn("context_words", F.split("context", " "))
        .withColumn("probe_shingles", F.array_distinct(_shingles("probe_words")))
        .withColumn("context_shingles", _shingles("context_words"))
        .select("*", F.inline(matches))
        .select(
            "doc_id",
            "start",
            length.alias("length"),
            "probe",
            (F.col("overlap") / F.size("probe_shingles")).alias("containment"),
            "is_verbatim",
        )
        .distinct()
    )


def _shingles(words_col: str) -> Column:
    starts = F.sequence(F.lit(1), F.size(words_col) - F.col("width") + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words_col, start, "width"), " ")
    )


def _word_counts(batch: pa.RecordBatch) -> Columns:
    return {
        "doc_id": batch["doc_id"],
        "n_words": Words(batch["text"], ALPHANUMERIC_LOWER).counts,
    }
