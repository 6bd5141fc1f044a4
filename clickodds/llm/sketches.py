"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup 2017), and exact shingle overlaps."""

import numpy as np
import pyarrow as pa

from clickodds.llm.batches import (
    count_per_segment,
    expand_runs,
    counts_to_offsets,
    run_start_mask,
    to_binaries,
)
from clickodds.llm.words import NON_WHITESPACE_LOWER, Words, mix64

EMPTY_BIN = np.iinfo(np.uint64).max
VALUE_BITS = 50


def fast_sketches(
    element_hashes: np.ndarray, set_ids: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Compute a sketch with ``n_bins`` bins for each set from the hashes of its elements.

    In each of the first ``n_bins`` rounds, every element is hashed to a random bin, and each bin
    keeps the minimum value from the first round that hits it. The next ``n_bins`` rounds assign all
    elements to each bin in turn, so no bin stays empty. A set stops early once its sketch is full,
    after about ``n_bins * log(n_bins)`` hash evaluations. Two sketches match in a bin with
    probability equal to the sets' Jaccard similarity, and the number of matches satisfies Chernoff
    bounds even for very small sets.
    """
    sketches = np.full((n_sets, n_bins), EMPTY_BIN)
    active_sets = set_ids[run_start_mask(set_ids)]
    for round_index, seed in enumerate(mix64(np.arange(2 * n_bins))):
        if not len(active_sets):
            break
        round_hashes = mix64(element_hashes ^ seed)
        bins = (
            (round_hashes % n_bins).view(np.int64)
            if round_index < n_bins
            else round_index - n_bins
        )
        values = (round_index << VALUE_BITS) | (round_hashes >> (64 - VALUE_BITS))
        np.minimum.at(sketches.ravel(), set_ids * n_bins + bins, values)
        has_empty_bin = sketches[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.all():
            active_sets = active_sets[has_empty_bin]
            is_active = np.isin(set_ids, active_sets, kind="table")
            element_hashes = element_hashes[is_active]
            set_ids = set_ids[is_active]
    return sketches


def shingle_overlaps(
    left: pa.Array, right: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets for each pair of texts.

    Shingles are compared by their words, not by hashes. Each distinct text is tokenized only once.
    """
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    left_ids, right_ids = texts.indices.to_numpy().astype(np.int64).reshape(2, -1)
    words = Words(texts.dictionary, NON_WHITESPACE_LOWER)
    starts, stops = words.shingles(shingle_size)
    positions = starts[:, None] + np.arange(shingle_size)
    word_ids = words.strings.dictionary_encode().indices.to_numpy()
    padded_ids = np.where(
        positions < stops[:, None], word_ids.take(positions, mode="clip"), -1
    )
    shingles = to_binaries(
        padded_ids.ravel(), np.arange(len(starts) + 1) * shingle_size
    ).dictionary_encode()

    keys = np.sort(words.text_of[starts] << 32 | shingles.indices.to_numpy())
    keys = keys[run_start_mask(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts.dictionary) + 1) << 32)
    set_sizes = np.diff(offsets)
    pair_index, key_index = expand_runs(set_sizes[left_ids])
    probe_keys = (
        keys[offsets[left_ids][pair_index] + key_index]
        + ((right_ids - left_ids) << 32)[pair_index]
    )
    is_common = keys.take(np.searchsorted(keys, probe_keys), mode="clip") == probe_keys
    intersection_sizes = count_per_segment(
        is_common, counts_to_offsets(set_sizes[left_ids])
    )
    return (
        intersection_sizes,
        set_sizes[left_ids] + set_sizes[right_ids] - intersection_sizes,
    )
