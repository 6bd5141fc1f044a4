"""Score documents by masked pseudo-likelihood (Salazar et al. 2020) under a model of the corpus.

The vocabulary is built from corpus-wide word counts. Each frequent word gets its own token. Rare
words are hashed into shared tokens by shape (first and last letters) and split that token's
probability in proportion to their counts. A ``WindowNetwork`` sized for the vocabulary is then
trained on all documents in rounds of parameter averaging (``waves``): replicas start from the same
parameters, each trains on its partition of the round's data, and the results are averaged.

Each replica group (``team``) runs in one task and shuffles only its mean. A group trains on about
one word per parameter, so shuffle volume stays proportional to the corpus at any vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickodds.llm.batches import (
    Columns,
    from_binaries,
    map_batches,
    map_tasks,
    run_start_mask,
    to_binaries,
)
from clickodds.llm.corpus import select_texts
from clickodds.llm.window_network import SparseAdam, WindowNetwork
from clickodds.llm.words import Words, mix64
from clickodds.session import DEFAULT_SEED, shared
from clickodds.sources.parquet import write_table
from clickodds.sources.scratch import materialize, scratch_folder, scratch_scope

UNIT_DTYPE = np.dtype("<u4")
# Pseudo-count of an unseen word within its shared token.
UNSEEN_COUNT = 0.5
COUNTING_BATCH_BYTES = 2**22
SCORING_WINDOWS = 4096
# Parameters are averaged in shards. Shards shrink as the number of replica groups grows, so that
# averaging one shard reads at most about this many values.
VALUES_PER_AVERAGE = 2**22
MAX_SHARD_SIZE = 2**15
SHARD_SCHEMA = (
    "piece bigint, replica bigint, weight double, moved binary, values binary"
)
# Rare words are joined to their counts in buckets of about this many distinct and total words.
KEYS_PER_BUCKET, WORDS_PER_BUCKET = 2**19, 2**24
BUCKET_SCHEMA = "bucket int, keys binary, counts binary, rows binary, origin bigint"


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Each epoch masks every word of every text once.

    Partitioning depends only on the data, so a seed produces the same model on any cluster. More
    averaging rounds (``waves``) make better use of a very large corpus.

    Every word seen at least ``min_count`` times gets its own token. ``network`` sets the minimum
    model size; its fork count is increased as needed to fit these words.
    """

    network: WindowNetwork = WindowNetwork()
    epochs: int = 1
    waves: int = 4
    words_per_replica: int = 1_000_000
    batch_windows: int = 1024
    rate: float = 0.01
    seed: int = DEFAULT_SEED
    min_count: int = 100


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to token ids: ``shapes`` shared tokens, then the frequent words' sorted ``keys``.

    ``counts`` holds the corpus count of each token, and the ``pooled`` DataFrame holds the ``key``
    and count ``n`` of every rare word. ``log_shares`` holds the log-probability of a frequent or
    unseen word given its token. A rare word is ``n / UNSEEN_COUNT`` times as likely as an unseen
    word with the same token.
    """

    shapes: int
    keys: np.ndarray
    counts: np.ndarray
    log_shares: np.ndarray
    pooled: DataFrame

    def __getstate__(self) -> dict:
        """Exclude the DataFrame and the cached index when pickling for executors."""
        return {
            key: value
            for key, value in vars(self).items()
            if key not in ("pooled", "_index")
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id of every word and the offsets of the texts."""
        words = Words(texts)
        return self.units_of(_word_keys(words, self.shapes)), words.offsets

    def units_of(self, keys: np.ndarray) -> np.ndarray:
        index = self._index.get_indexer(keys)
        return np.where(index >= 0, self.shapes + index, keys % self.shapes).astype(
            UNIT_DTYPE
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model, whose size scales with the number of frequent words."""

    network: WindowNetwork
    vocabulary: Vocabulary
    parameters: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row by masking each word in turn and summing the natural log-probabilities.

        Returns ``doc_id``, ``n_words``, ``log_likelihood`` and ``pseudo_perplexity``, which is
        lower for more typical text. Words are split on ASCII whitespace. Texts with no words,
        including nulls, get a sum of 0 and a null perplexity. Duplicate rows are each scored.
        """
        schema = (
            "doc_id bigint, n_words bigint, base double, keys binary, counts binary"
        )
        score_batch = partial(
            _score_batch, self.network, self.vocabulary, self.parameters
        )
        scored = map_batches(select_texts(docs), score_batch, schema)
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        gains = _pooled_gains(scored, self.vocabulary.pooled)
        log_likelihood = F.col("base") + F.coalesce("gain", F.lit(0.0))
        perplexity = F.exp(F.try_divide(-F.col("log_likelihood"), "n_words"))
        return (
            scored.join(gains, "row", "left")
            .select("doc_id", "n_words", log_likelihood.alias("log_likelihood"))
            .withColumn("pseudo_perplexity", perplexity)
        )


def build_vocabulary(
    docs: DataFrame, vocab_size: int, min_count: int = TrainingSettings.min_count
) -> Vocabulary:
    """Build a vocabulary from word counts. Only token totals and keys are collected to the driver.

    Half of ``vocab_size`` is reserved for shape tokens. Every word seen at least ``min_count``
    times gets its own token, growing the vocabulary if necessary. If slots remain, as in a small
    corpus, they go to the next most frequent words.
    """
    n_shapes = vocab_size // 2

    def count_batch(batch: pa.RecordBatch) -> Columns:
        keys, counts = np.unique(
            _word_keys(Words(batch["text"]), n_shapes), return_counts=True
        )
        return {"key": keys, "n": counts}

    partial_counts = map_batches(
        select_texts(docs).select("text"),
        count_batch,
        "key bigint, n bigint",
        COUNTING_BATCH_BYTES,
    )
    word_counts = materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))
    frequent = word_counts.where(F.col("n") >= min_count)
    if (required_size := n_shapes + frequent.count()) > vocab_size:
        vocab_size = required_size
    else:
        candidates = word_counts.where(F.col("n") >= min(min_count, 2))
        frequent = candidates.orderBy(F.desc("n"), "key").limit(vocab_size - n_shapes)
    keys, key_counts = (
        column.to_numpy() for column in frequent.toArrow().sort_by("key").columns
    )
    rare_words = materialize(word_counts.join(frequent, "key", "left_anti"))

    counts, log_shares = np.zeros((2, vocab_size))
    for shape, count in (
        rare_words.groupBy(F.col("key") % n_shapes).agg(F.sum("n")).collect()
    ):
        counts[shape] = count
    counts[n_shapes : n_shapes + len(keys)] = key_counts
    log_shares[:n_shapes] = -np.log1p(counts[:n_shapes] / UNSEEN_COUNT)
    return Vocabulary(n_shapes, keys, counts, log_shares, rare_words)


def train_masked_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> MaskedModel:
    """Train on every row, including duplicates. A corpus with no words yields a uniform model."""
    spark = docs.sparkSession
    vocabulary = build_vocabulary(docs, settings.network.units, settings.min_count)
    network = settings.network.sized_for(vocabulary.counts)
    settings = replace(settings, network=network)
    parameters = network.initial(
        vocabulary.counts, np.random.default_rng(settings.seed)
    )
    words_per_wave = vocabulary.counts.sum() / settings.waves
    n_replicas = max(math.ceil(words_per_wave / settings.words_per_replica), 1)
    n_groups = math.ceil(
        n_replicas / math.ceil(len(parameters) / settings.words_per_replica)
    )
    shard_size = min(MAX_SHARD_SIZE, math.ceil(VALUES_PER_AVERAGE / n_groups))

    def encode(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "units": to_binaries(*vocabulary.encode(batch["text"])),
        }

    split = F.pmod(
        F.xxhash64("doc_id", F.lit(settings.seed)), F.lit(settings.waves * n_replicas)
    )
    encoded = map_batches(
        select_texts(docs), encode, "doc_id bigint, units binary"
    ).withColumns(
        {
            "wave": split % settings.waves,
            "replica": F.floor(split / settings.waves).cast("int"),
        }
    )
    with scratch_scope():
        encoded = write_table(
            encoded, f"{scratch_folder(spark)}/units", partition_by=("wave",)
        )
        for epoch, wave in product(range(settings.epochs), range(settings.waves)):
            inputs = encoded.where((F.col("wave") == wave) & (F.length("units") > 0))
            inputs = inputs.withColumn("team", F.col("replica") % n_groups)
            inputs = inputs.repartitionById(n_groups, "team").groupBy("team")
            with shared(spark, parameters) as initial_params:
                train = _make_trainer(settings, initial_params, epoch, wave, shard_size)
                parameters = _average_replicas(
                    inputs.applyInArrow(train, SHARD_SCHEMA), initial_params, shard_size
                )
    return MaskedModel(network, vocabulary, parameters)


def _word_keys(words: Words, n_shapes: int) -> np.ndarray:
    """Return non-negative word keys; ``key % n_shapes`` hashes the first byte and the last two."""
    data = np.frombuffer(words.raw, np.uint8)
    affixes = np.zeros((len(words), 8), np.uint8)
    affixes[:, 0], affixes[:, 1] = data[words.starts], data[words.stops - 1]
    affixes[:, 2] = data[np.maximum(words.stops - 2, words.starts)]
    shape_ids = mix64(affixes.view(np.uint64).ravel()) % n_shapes
    return ((words.hashes() >> 17) * n_shapes + shape_ids).view(np.int64)


def _score_batch(
    network: WindowNetwork,
    vocabulary: Vocabulary,
    parameters: np.ndarray,
    batch: pa.RecordBatch,
) -> Columns:
    """Compute each text's ``base`` log-likelihood, treating rare words as unseen."""
    words = Words(batch["text"])
    keys = _word_keys(words, vocabulary.shapes)
    token_ids = vocabulary.units_of(keys)
    windows, rows = network.windows(token_ids, words.offsets)
    log_probs = vocabulary.log_shares[token_ids]
    for start in range(0, len(rows), SCORING_WINDOWS):
        chunk = slice(start, start + SCORING_WINDOWS)
        log_probs[chunk] += network.log_chances(parameters, windows[rows[chunk]])
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "base": np.bincount(words.text_of, log_probs, len(words.counts)),
        **_count_keys_per_text(words, keys, token_ids < vocabulary.shapes),
    }


def _count_keys_per_text(words: Words, keys: np.ndarray, mask: np.ndarray) -> Columns:
    """Return each text's distinct ``keys`` and their ``counts`` for words selected by ``mask``."""
    codes, unique_keys = pd.factorize(keys[mask])
    pairs, counts = np.unique((words.text_of[mask] << 32) + codes, return_counts=True)
    offsets = np.searchsorted(pairs >> 32, np.arange(len(words.offsets)))
    return {
        "keys": to_binaries(unique_keys.take(pairs & (2**32 - 1)), offsets),
        "counts": to_binaries(counts.astype(np.int32), offsets),
    }


def _pooled_gains(scored: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Compute the log-likelihood ``gain`` per ``row`` from the corpus counts of its rare words.

    Words are shuffled as packed arrays per bucket, since one row per word would take several times
    the space. A task holds one bucket's counts in memory and streams the occurrences against them.
    The gains, still packed, are then aggregated by the small input batch they came from.
    """
    total_words = scored.agg(F.sum("n_words")).first()[0] or 0
    n_buckets = (
        max(rare_words.count() // KEYS_PER_BUCKET, total_words // WORDS_PER_BUCKET) + 1
    )

    def pack_counts(batch: pa.RecordBatch) -> Columns:
        packed = _pack_by_bucket(
            n_buckets, keys=batch["key"].to_numpy(), counts=batch["n"].to_numpy()
        )
        return packed | dict.fromkeys(
            ("rows", "origin"), [None] * len(packed["bucket"])
        )

    def pack_occurrences(batch: pa.RecordBatch) -> Columns:
        keys, offsets = from_binaries(batch["keys"], np.int64)
        counts, _ = from_binaries(batch["counts"], np.int32)
        row_ids = np.repeat(batch["row"].to_numpy(), np.diff(offsets))
        packed = _pack_by_bucket(n_buckets, keys=keys, counts=counts, rows=row_ids)
        return packed | {"origin": np.full(len(packed["bucket"]), row_ids[0])}

    def sum_gains(records: pa.Table) -> pa.Table:
        row_ids, _ = from_binaries(records["rows"].combine_chunks(), np.int64)
        gains, _ = from_binaries(records["gains"].combine_chunks(), np.float64)
        unique_ids, inverse = np.unique(row_ids, return_inverse=True)
        return pa.table({"row": unique_ids, "gain": np.bincount(inverse, gains)})

    occurrences = scored.where(F.length("keys") > 0).select("row", "keys", "counts")
    bucketed = (
        map_batches(rare_words, pack_counts, BUCKET_SCHEMA)
        .union(map_batches(occurrences, pack_occurrences, BUCKET_SCHEMA))
        .repartitionById(n_buckets, "bucket")
        .sortWithinPartitions("bucket", F.col("rows").isNotNull())
    )
    gains = map_tasks(
        bucketed, _gains_by_bucket, "origin bigint, rows binary, gains binary"
    )
    return gains.groupBy("origin").applyInArrow(sum_gains, "row bigint, gain double")


def _pack_by_bucket(n_buckets: int, **columns: np.ndarray) -> dict:
    """Pack the columns as bytes into one row per hash bucket of ``keys``, keeping input order."""
    bucket_ids = (mix64(columns["keys"]) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = np.append(run_starts, len(order))
    packed = {
        name: to_binaries(values[order], offsets) for name, values in columns.items()
    }
    return {"bucket": bucket_ids[order[run_starts]].astype(np.int32), **packed}


def _gains_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Join word occurrences to their corpus counts within each bucket and yield per-row gains.

    Input must be grouped by bucket, with the corpus counts (records with null ``rows``) first.
    """
    records = (record for batch in batches for record in batch.to_pylist())
    for _, bucket_records in groupby(records, itemgetter("bucket")):
        keys = bytearray()
        counts = bytearray()
        index = None
        for record in bucket_records:
            if record["rows"] is None:
                keys += record["keys"]
                counts += record["counts"]
                continue
            if index is None:
                index = pd.Index(np.frombuffer(keys, np.int64))
                # Unseen words map to index -1, so append a zero gain for them.
                log_ratios = np.append(
                    np.log(np.frombuffer(counts, np.int64) / UNSEEN_COUNT), 0
                )
            gains = log_ratios[
                index.get_indexer(np.frombuffer(record["keys"], np.int64))
            ]
            gains *= np.frombuffer(record["counts"], np.int32)
            row_ids = np.frombuffer(record["rows"], np.int64)
            run_starts = np.flatnonzero(run_start_mask(row_ids))
            yield {
                "origin": [record["origin"]],
                "rows": [row_ids[run_starts].tobytes()],
                "gains": [np.add.reduceat(gains, run_starts).tobytes()],
            }


def _make_trainer(
    settings: TrainingSettings,
    initial_params: Broadcast,
    epoch: int,
    wave: int,
    shard_size: int = MAX_SHARD_SIZE,
):
    """Return the function that trains one replica group.

    The learning rate decays linearly over all rounds of all epochs.
    """
    network = settings.network

    def train_replica(replica: int, inputs: pa.Table) -> tuple[np.ndarray, int]:
        texts = inputs.sort_by([("doc_id", "ascending"), ("units", "ascending")])[
            "units"
        ]
        windows, rows = network.windows(
            *from_binaries(texts.combine_chunks(), UNIT_DTYPE)
        )
        rng = np.random.default_rng([settings.seed, epoch, wave, replica])
        examples = windows[rng.permutation(rows)]
        n_steps = math.ceil(len(examples) / settings.batch_windows)
        parameters = initial_params.value.copy()
        optimizers = [SparseAdam(table) for table in network.tables(parameters)]
        for step, batch in enumerate(np.array_split(examples, n_steps)):
            progress = (
                epoch + (wave + step / n_steps) / settings.waves
            ) / settings.epochs
            gradients = network.row_gradients(parameters, batch)
            for optimizer, (indices, gradient) in zip(optimizers, gradients):
                optimizer.update(
                    indices, gradient, settings.rate * (1 - 0.9 * progress)
                )
        return parameters, len(examples)

    def train_group(inputs: pa.Table) -> pa.Table:
        replica_ids = inputs["replica"].to_numpy()
        mean = None
        weight = 0
        for replica in np.unique(replica_ids).tolist():
            parameters, n_words = train_replica(
                replica, inputs.filter(replica_ids == replica)
            )
            weight += n_words
            if mean is not None:
                parameters -= mean
                parameters *= n_words / weight
                parameters += mean
            mean = parameters
        metadata = {"replica": int(replica_ids.min()), "weight": float(weight)}
        updates = _sparse_updates(initial_params.value, mean, shard_size)
        return pa.Table.from_pylist([metadata | update for update in updates])

    return train_group


def _sparse_updates(
    before: np.ndarray, after: np.ndarray, shard_size: int
) -> Iterator[dict]:
    """Yield each shard's changed values and a bitmask of their positions.

    A replica updates only the rows of the words it sees, regardless of vocabulary size.
    """
    for shard_id, start in enumerate(range(0, len(after), shard_size)):
        shard = slice(start, start + shard_size)
        changed = after[shard] != before[shard]
        mask = np.packbits(changed)
        values = after[shard][changed]
        yield {"piece": shard_id, "moved": mask.tobytes(), "values": values.tobytes()}


def _average_replicas(
    updates: DataFrame, initial_params: Broadcast, shard_size: int
) -> np.ndarray:
    """Compute the replicas' weighted mean by shard, so no row or group holds the full model."""

    def average_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("replica")
        shard_id = rows["piece"][0].as_py()
        weights = rows["weight"].to_numpy()
        values = np.tile(
            initial_params.value[shard_id * shard_size :][:shard_size], (len(rows), 1)
        )
        masks, _ = from_binaries(rows["moved"].combine_chunks(), np.uint8)
        changed = np.unpackbits(
            masks.reshape(len(rows), -1), axis=1, count=values.shape[1]
        )
        values[changed.view(bool)], _ = from_binaries(
            rows["values"].combine_chunks(), np.float32
        )
        mean = (weights / weights.sum()).astype(np.float32) @ values
        return pa.table({"piece": [shard_id], "mean": [mean.tobytes()]})

    means = (
        updates.groupBy("piece")
        .applyInArrow(average_shard, "piece bigint, mean binary")
        .rdd
    )
    parameters = initial_params.value.copy()
    for shard_id, mean in means.collect():
        parameters[shard_id * shard_size :][:shard_size] = np.frombuffer(
            mean, np.float32
        )
    # Without this, shuffle files from every round stay on disk until the driver garbage-collects.
    means.cleanShuffleDependencies(blocking=True)
    return parameters
