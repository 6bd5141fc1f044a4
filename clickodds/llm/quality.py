"""Document quality filtering on text statistics: two fixed rules, then an isolation forest.

The forest is fitted on the statistics of good documents, so it also rejects kinds of low-quality
text that have not been labelled. Bad labels are only used to tune the anomaly score threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickodds.llm.batches import (
    split_batch,
    count_per_segment,
    range_mask,
    counts_to_offsets,
    repeats,
    run_start_mask,
)
from clickodds.llm.corpus import drop_null_ids, select_texts
from clickodds.llm.isolation_forest import IsolationForest
from clickodds.llm.words import Words, byte_class, hash_bytes, hash_runs, hash_with_tags
from clickodds.session import DEFAULT_SEED
from clickodds.sources.scratch import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

CHARACTER_COUNTS = {
    "n_symbols": byte_class(r"[#*$%&|<>]"),
    "n_punctuation": byte_class(r"[!-/:-@\[-`{-~]"),
    "n_capitals": byte_class("[A-Z]"),
    "n_digits": byte_class("[0-9]"),
}
# Whitespace and UTF-8 continuation bytes.
NOT_A_WORD_CHARACTER = byte_class(r"[\x20\x09-\x0D\x80-\xBF]")
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_echo_words",
    *CHARACTER_COUNTS,
)
SCORE_STEPS = 2000
# At this word count, a text's ratios are shrunk halfway towards the medians.
PRIOR_WORDS = 30

Counts = dict[str, np.ndarray]


@dataclass(frozen=True)
class ForestSettings:
    """Settings for fitting the forest on up to ``max_fit_rows`` rows labelled good, sampled by hash.

    If there are no such rows, the sample ignores labels. ``fallback_threshold`` is used when the
    labels do not include both good and bad documents.
    """

    trees: int = 200
    rows_per_tree: int = 256
    max_fit_rows: int = 20_000
    fallback_threshold: float = 0.7
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class AnomalyScorer:
    """An isolation forest over the deviations of a text's ratios from the medians in ``typical``.

    Ratios are noisy for short texts, so their deviations are down-weighted.
    """

    typical: np.ndarray
    forest: IsolationForest

    @classmethod
    def fit(cls, counts: Counts, settings: ForestSettings) -> "AnomalyScorer":
        medians = (
            np.median(_ratios(counts), axis=0)
            if len(counts["n_words"])
            else np.zeros(1)
        )
        features = _deviations(counts, medians)
        forest = IsolationForest.fit(
            features, settings.trees, settings.rows_per_tree, settings.seed
        )
        return cls(medians, forest)

    def scores(self, counts: Counts) -> np.ndarray:
        return self.forest.scores(_deviations(counts, self.typical))

    def column(self) -> Column:
        """Return the anomaly score column for the output of ``compute_rule_statistics``."""

        @F.arrow_udf("double")
        def anomaly_score(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.scores({name: rows.field(name).to_numpy() for name in STATISTICS})
            )

        return anomaly_score(F.struct(*STATISTICS))


@dataclass(frozen=True)
class QualityModel:
    """A filter that keeps documents that pass the fixed rules and score below ``threshold``."""

    scorer: AnomalyScorer
    threshold: float

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept`` to the output of ``compute_rule_statistics``."""
        scored = statistics.withColumn("anomaly_score", self.scorer.column())
        is_inlier = F.col("anomaly_score") < self.threshold
        return scored.withColumn("kept", ~F.col("base_failed") & is_inlier)

    def filter(self, docs: DataFrame) -> DataFrame:
        """Drop low-quality rows. Each row is scored from its own text, so no shuffle is needed."""

        @F.arrow_udf("boolean")
        def passes_quality_checks(texts: pa.Array) -> pa.Array:
            counts = _compute_text_statistics(texts)
            is_inlier = self.scorer.scores(counts) < self.threshold
            return pa.array(is_inlier & ~_fails_base_rules(counts))

        return drop_null_ids(docs).filter(
            passes_quality_checks(F.col("text").cast("string"))
        )


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS`` of the full text, and ``base_failed`` for each row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, ``n_repeat_words`` counts words in 5-grams that occur more than once, and
    ``n_echo_words`` counts words equal to the previous word. A text fails the fixed rules if it has
    fewer than ten words (including null and empty texts) or more than 20% of its words in repeated
    5-grams. Duplicate rows are preserved.
    """

    @F.arrow_udf(
        ", ".join(f"{name} bigint" for name in STATISTICS) + ", base_failed boolean"
    )
    def compute_statistics(texts: pa.Array) -> pa.Array:
        counts = _compute_text_statistics(texts)
        columns = {**counts, "base_failed": _fails_base_rules(counts)}
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    statistics = select_texts(docs).select(
        "doc_id", compute_statistics("text").alias("measured")
    )
    return materialize(statistics.select("doc_id", "measured.*"))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> QualityModel:
    """Fit the forest and choose the threshold that misclassifies the fewest labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values and nulls are
    ignored, and a document with conflicting labels is treated as bad.
    """
    by_document = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    doc_labels = by_document.agg(F.min("quality").alias("good"))
    passing = statistics.filter("NOT base_failed")
    labelled = materialize(passing.join(doc_labels, "doc_id"))
    sample = _sample(labelled.filter("good = 1"), settings) or _sample(
        passing, settings
    )
    scorer = AnomalyScorer.fit(
        {name: sample[name].to_numpy() for name in STATISTICS}, settings
    )
    if len(sample) < 2:
        return QualityModel(scorer, np.inf)

    score_bin = F.floor(F.col("score") * SCORE_STEPS)
    scored = labelled.select(F.col("good").cast("int"), scorer.column().alias("score"))
    bad_counts, good_counts = histograms = np.zeros((2, SCORE_STEPS + 1), np.int64)
    for is_good, bin_index, count in (
        scored.groupBy("good", score_bin).count().collect()
    ):
        histograms[is_good, bin_index] = count
    if not (bad_counts.any() and good_counts.any()):
        return QualityModel(scorer, settings.fallback_threshold)
    errors = counts_to_offsets(bad_counts) - counts_to_offsets(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return QualityModel(scorer, float(best_bins[len(best_bins) // 2] / SCORE_STEPS))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a quality model on ``docs`` and return the rows that pass it."""
    return fit_quality_model(compute_rule_statistics(docs), labels, settings).filter(
        docs
    )


def _sample(statistics: DataFrame, settings: ForestSettings) -> pa.Table:
    sort_key = F.xxhash64("doc_id", F.lit(settings.seed))
    return (
        statistics.orderBy(sort_key, *STATISTICS).limit(settings.max_fit_rows).toArrow()
    )


def _fails_base_rules(counts: Counts) -> np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _deviations(counts: Counts, medians: np.ndarray) -> np.ndarray:
    weights = counts["n_words"] / (counts["n_words"] + PRIOR_WORDS)
    return (_ratios(counts) - medians) * weights[:, None]


def _ratios(counts: Counts) -> np.ndarray:
    """Normalize the statistics to ratios so that length alone does not make a document an outlier."""
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    return np.column_stack(
        [
            n_chars / n_words,
            counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
            counts["n_repeat_words"] / n_words,
            counts["n_echo_words"] / n_words,
            np.log1p(counts["n_distinct_words"]) / np.log1p(n_words),
            *(counts[name] / n_chars for name in CHARACTER_COUNTS),
        ]
    )


def _compute_text_statistics(texts: pa.Array) -> Counts:
    parts = [
        _compute_word_statistics(Words(part["text"]))
        for part in split_batch(pa.record_batch({"text": texts}))
    ]
    return {name: np.concatenate([part[name] for part in parts]) for name in STATISTICS}


def _compute_word_statistics(words: Words) -> Counts:
    def count_words(mask: np.ndarray) -> np.ndarray:
        return count_per_segment(mask, words.offsets)

    def count_bytes(table: bytes) -> np.ndarray:
        return count_per_segment(words.marks(table), words.text_bytes)

    hashes = hash_with_tags(words.hashes(), words.text_of)
    starts = words.windows(REPEAT_WINDOW)
    repeat_starts = starts[
        repeats(hash_runs(hashes, starts, starts + REPEAT_WINDOW))[1]
    ]

    text_ids, line_starts, line_ends = words.lines()
    has_word = np.searchsorted(words.starts, line_starts) < np.searchsorted(
        words.starts, line_ends
    )
    text_ids = text_ids[has_word]
    line_starts = line_starts[has_word]
    line_ends = line_ends[has_word]
    is_duplicate, _ = repeats(
        hash_with_tags(hash_bytes(words.raw, line_starts, line_ends), text_ids)
    )
    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.text_bytes) - count_bytes(NOT_A_WORD_CHARACTER),
        "n_lines": np.bincount(text_ids, minlength=len(words.counts)),
        "n_dup_lines": np.bincount(text_ids[is_duplicate], minlength=len(words.counts)),
        "n_repeat_words": count_words(
            range_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
        ),
        "n_distinct_words": words.counts - count_words(repeats(hashes)[0]),
        "n_echo_words": count_words(~run_start_mask(hashes)),
        **{name: count_bytes(table) for name, table in CHARACTER_COUNTS.items()},
    }
