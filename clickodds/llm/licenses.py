"""Licence notice detection using a paragraph classifier that runs entirely in the JVM.

A paragraph's features are its unigrams and bigrams that occur in the notice vocabulary. An MLlib
multinomial logistic regression, trained on augmented notices, predicts a licence family, unknown or
none. Probabilities are calibrated on held-out examples, and a predicted family is accepted only if
the paragraph also matches one of that family's templates. Scanning uses only DataFrame functions.
"""

import json
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickodds.llm import license_notices as notices
from clickodds.llm.corpus import select_texts
from clickodds.llm.license_notices import NO_LICENSE, UNKNOWN_LICENSE
from clickodds.session import DEFAULT_SEED
from clickodds.sources.scratch import materialize

CLASSES = (
    NO_LICENSE,
    UNKNOWN_LICENSE,
    *(notices.LICENSE_NAMES | notices.LICENSE_TEXTS),
)
PARAGRAPH_KEY = ("doc_id", "paragraph")

# An empty line, or a line break after the end of a sentence. Wrapped lines are not split.
PARAGRAPH_BREAK = r"\n(?:[ \t\r]*+\n|(?<=[.!?]\n|[.!?]\r\n))\s*+"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\xBF‐-‧]+"
VARIANTS_PER_CITATION = 3
VARIANTS_PER_SENTENCE = 48
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)


@dataclass(frozen=True)
class ScanSettings:
    """Training settings and acceptance thresholds for the licence scan.

    Up to ``max_corpus_examples`` corpus paragraphs are used as negative examples, sampled by hash
    from those that do not mention a licence and have few notice bigrams. ``max_false_rate`` is the
    maximum fraction of held-out none or unknown examples that may be assigned a family.
    ``min_similarity`` is the fraction of a template's features required to confirm its family.
    """

    max_corpus_examples: int = 2000
    max_false_rate: float = 0.01
    min_similarity: float = 0.7
    regularization: float = 3e-5
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class LicenseClassifier:
    """A linear classifier with per-class weights for each feature of the fixed notice vocabulary."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    temperature: float = 1.0
    min_confidence: float = 0.5

    def logits(self, paragraphs: DataFrame) -> DataFrame:
        """Add a ``logits`` array to rows with the ``PARAGRAPH_KEY`` and ``features`` columns."""
        rows = [
            {"feature": feature, "weights": row}
            for feature, row in self.weights.items()
        ]
        schema = "feature: string, weights: array<double>"
        weights = _literal_table(paragraphs.sparkSession, rows, schema)
        class_logits = [
            F.coalesce(F.sum(F.col("weights")[index]), F.lit(0.0)) + intercept
            for index, intercept in enumerate(self.intercepts)
        ]
        return (
            paragraphs.withColumn("feature", F.explode("features"))
            .join(F.broadcast(weights), "feature", "left")
            .groupBy(*paragraphs.columns)
            .agg(F.array(*class_logits).alias("logits"))
        )

    def predict(self, paragraphs: DataFrame) -> DataFrame:
        """Add the most likely class as ``predicted`` and its probability as ``confidence``."""
        max_logit = F.array_max("logits")
        class_position = F.array_position("logits", max_logit).cast("int")
        return self.logits(paragraphs).select(
            *paragraphs.columns,
            F.element_at(F.lit(list(CLASSES)), class_position).alias("predicted"),
            F.exp(_log_softmax(max_logit, self.temperature)).alias("confidence"),
        )


def find_notices(docs: DataFrame, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Return the paragraphs that contain a licence notice.

    The columns are ``doc_id``, ``paragraph`` (zero-based), ``license``, the classifier's
    ``confidence`` and the ``similarity`` to the predicted family's nearest template.

    The licence is unknown if the prediction is unknown, has low confidence or is not confirmed by a
    template; such paragraphs are kept only if they mention a licence. Rows with the same id are
    treated as one document, and their paragraphs are merged by index.
    """
    spark = docs.sparkSession
    sentences = _seed_sentences(spark)
    vocabulary = sentences.select(F.explode("features")).distinct().collect()
    paragraphs = materialize(
        _extract_features(_split_paragraphs(docs), sorted(row[0] for row in vocabulary))
    )
    classifier = _train(
        _build_training_examples(sentences, paragraphs, settings), settings
    )

    templates = (
        sentences.filter("is_template")
        .groupBy(F.col("family").alias("predicted"))
        .agg(F.collect_list("features").alias("templates"))
    )
    template_similarities = F.transform(
        "templates",
        lambda template: F.size(F.array_intersect(template, "features"))
        / F.size(template),
    )
    similarity = F.coalesce(F.array_max(template_similarities), F.lit(0.0))
    is_confident = F.col("confidence") >= classifier.min_confidence
    is_confirmed = is_confident & (similarity >= settings.min_similarity)
    return (
        classifier.predict(paragraphs)
        .filter(F.col("predicted") != NO_LICENSE)
        .join(F.broadcast(templates), "predicted", "left")
        .filter(is_confirmed | _mentions_license())
        .select(
            *PARAGRAPH_KEY,
            F.when(is_confirmed, F.col("predicted"))
            .otherwise(UNKNOWN_LICENSE)
            .alias("license"),
            "confidence",
            similarity.alias("similarity"),
        )
    )


def scan_licenses(
    docs: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return a licence summary for each row of ``docs``.

    The columns are ``doc_id``, the highest-confidence ``license`` with its ``confidence`` and
    ``similarity``, all detected ``licenses`` in sorted order, and ``n_notices``.

    A known family takes precedence over an unknown licence. Documents without a notice, including
    null or empty ones, get the licence ``none`` with null confidence and similarity.
    """
    is_known = F.col("license") != UNKNOWN_LICENSE
    doc_licenses = (
        find_notices(docs, settings)
        .groupBy("doc_id")
        .agg(
            F.max(F.struct(is_known, "confidence", "similarity", "license")).alias(
                "best"
            ),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.count("*").alias("n_notices"),
        )
    )
    return (
        select_texts(docs)
        .join(doc_licenses, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("best.license", F.lit(NO_LICENSE)).alias("license"),
            "best.confidence",
            "best.similarity",
            F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
            F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        )
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = F.posexplode(F.split("text", PARAGRAPH_BREAK)).alias(
        "paragraph", "text"
    )
    return select_texts(docs).select("doc_id", paragraphs)


def _extract_features(
    paragraphs: DataFrame, vocabulary: list[str] | None = None
) -> DataFrame:
    """Replace ``text`` with sorted ``features``. Rows with none cannot be notices and are dropped."""
    normalized_text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    keys = [name for name in paragraphs.columns if name != "text"]
    words = paragraphs.select(
        *keys, F.split(normalized_text, SEPARATORS).alias("words")
    )
    words = words.select("*", F.posexplode("words").alias("place", "word")).filter(
        "word != ''"
    )
    if vocabulary:
        words = words.filter(
            _is_in("word", {feature.split()[0] for feature in vocabulary})
        )
    word = F.col("word")
    next_word = F.nullif(F.get("words", F.col("place") + 1), F.lit(""))
    is_content_word = ~word.isin(*notices.STOP_WORDS)
    is_content_bigram = is_content_word | ~next_word.isin(*notices.STOP_WORDS)
    bigram = F.concat(word, F.lit(" "), next_word)
    ngrams = F.array(F.when(is_content_word, word), F.when(is_content_bigram, bigram))
    features = words.select(*keys, F.explode(ngrams).alias("feature")).filter(
        "feature IS NOT NULL"
    )
    if vocabulary:
        features = features.filter(_is_in("feature", set(vocabulary)))
    return features.groupBy(*keys).agg(
        F.sort_array(F.collect_set("feature")).alias("features")
    )


def _mentions_license() -> Column:
    return F.exists("features", lambda feature: feature.contains("licens"))


def _is_in(column: str, values: set[str]) -> Column:
    """Build an ``IN`` predicate from one SQL string, which is much faster than a literal per value.

    Values are not escaped because features never contain quotes.
    """
    return F.expr(f"""{column} IN ('{"', '".join(sorted(values))}')""")


def _seed_sentences(spark: SparkSession) -> DataFrame:
    """Return the features and training variant count of each template and example sentence."""
    names_by_family = {
        **notices.LICENSE_NAMES,
        UNKNOWN_LICENSE: notices.OTHER_LICENSE_NAMES,
    }
    rows = [
        (family, name, True, 0)
        for family, names in notices.LICENSE_NAMES.items()
        for name in names
    ]
    for family, texts in notices.LICENSE_TEXTS.items():
        rows += [(family, text, True, VARIANTS_PER_SENTENCE) for text in texts]
    for family, names in names_by_family.items():
        citations = (
            template.format(name)
            for template, name in product(notices.CITATION_TEMPLATES, names)
        )
        rows += [(family, text, False, VARIANTS_PER_CITATION) for text in citations]
    rows += [
        (NO_LICENSE, text, False, VARIANTS_PER_SENTENCE)
        for text in notices.HARD_NEGATIVES
    ]
    schema = "family: string, text: string, is_template: boolean, variants: int"
    records = [
        dict(zip(("family", "text", "is_template", "variants"), row)) for row in rows
    ]
    sentences = _literal_table(spark, records, schema).withColumn(
        "sentence", F.xxhash64("family", "text")
    )
    return materialize(_extract_features(sentences))


def _build_training_examples(
    sentences: DataFrame, paragraphs: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Build the training set from augmented sentences, unigram-only negatives and corpus negatives.

    Each augmented variant drops about 10% of its sentence's features and adds a few noise words.
    """
    noise_vocabulary = sorted(
        set(filter(str.islower, " ".join(notices.HARD_NEGATIVES).split()))
    )

    def sample_features(features: Column, percent: int) -> Column:
        return F.filter(
            features,
            lambda feature: F.abs(F.xxhash64("example", feature) % 100) < percent,
        )

    bigrams = F.filter("features", lambda feature: feature.contains(" "))
    noise_words = sample_features(
        F.array_except(F.lit(noise_vocabulary), "features"), 4
    )
    variants = (
        sentences.filter("variants > 0")
        .withColumn("variant", F.explode(F.sequence(F.lit(1), "variants")))
        .withColumn("example", F.xxhash64("sentence", "variant", F.lit(settings.seed)))
    )
    augmented = variants.select(
        "example",
        "family",
        F.concat(sample_features(F.col("features"), 90), noise_words),
    )
    unigram_negatives = variants.filter("variant % 3 = 0").select(
        "example",
        F.lit(NO_LICENSE),
        sample_features(F.array_except("features", bigrams), 60),
    )
    corpus_negatives = (
        paragraphs.filter(
            ~_mentions_license() & (F.size(bigrams) * 4 < F.size("features"))
        )
        .withColumn("example", F.xxhash64(*PARAGRAPH_KEY, F.lit(settings.seed)))
        .select("example", F.lit(NO_LICENSE), "features")
        .orderBy("example")
        .limit(settings.max_corpus_examples)
    )
    label = F.array_position(F.lit(list(CLASSES)), F.col("family")).cast("int") - 1
    examples = (
        augmented.union(unigram_negatives)
        .union(corpus_negatives)
        .toDF("example", "family", "features")
    )
    # With at most a few thousand rows, training is faster on a single partition.
    labelled = examples.withColumn("label", label).repartition(1)
    return materialize(labelled.sortWithinPartitions("example", "label"))


def _train(examples: DataFrame, settings: ScanSettings) -> LicenseClassifier:
    """Fit the classifier on 75% of the examples and calibrate it on the held-out 25%."""
    is_held_out = F.pmod("example", F.lit(4)) == 0
    vectorizer = CountVectorizer(
        inputCol="features", outputCol="vector", binary=True
    ).fit(examples)
    model = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=settings.regularization,
        standardization=False,
        maxIter=40,
    ).fit(vectorizer.transform(examples.filter(~is_held_out)))
    weights = model.coefficientMatrix.toArray().T.round(5).tolist()
    classifier = LicenseClassifier(
        dict(zip(vectorizer.vocabulary, weights)),
        model.interceptVector.toArray().tolist(),
    )

    held_out = materialize(classifier.logits(examples.filter(is_held_out)))
    true_logit = F.get("logits", "label")
    log_likelihoods = held_out.agg(
        *(F.avg(_log_softmax(true_logit, t)) for t in TEMPERATURES)
    ).first()
    temperature = TEMPERATURES[log_likelihoods.index(max(log_likelihoods))]
    first_family_index = CLASSES.index(UNKNOWN_LICENSE) + 1
    max_family_logit = F.array_max(
        F.slice("logits", first_family_index + 1, len(CLASSES))
    )
    false_positive_confidence = F.exp(_log_softmax(max_family_logit, temperature))
    (threshold,) = (
        held_out.filter(F.col("label") < first_family_index)
        .agg(F.percentile(false_positive_confidence, 1 - settings.max_false_rate))
        .first()
    )
    min_confidence = max(threshold, classifier.min_confidence)
    return replace(classifier, temperature=temperature, min_confidence=min_confidence)


def _log_softmax(logit: Column, temperature: float) -> Column:
    """Return the temperature-scaled log-softmax of ``logit``, an element of the ``logits`` column."""
    odds = F.transform("logits", lambda other: F.exp((other - logit) / temperature))
    return -F.log(F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x))


def _literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed ``rows`` in the query plan as a literal, so reading them needs no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
