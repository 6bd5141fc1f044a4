"""Vectorized extraction and hashing of words, lines and n-grams for a batch of texts."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickodds.llm.batches import (
    expand_runs,
    from_binaries,
    counts_to_offsets,
    to_binaries,
    to_lists,
)

SPACE, NEWLINE = b" \n"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: str) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, chr(code))) for code in range(256))


@dataclass(frozen=True)
class WordRule:
    """A word-splitting rule. ``pattern`` matches runs of anything except certain ASCII separators."""

    pattern: str
    lower_ascii: bool = False

    @cached_property
    def table(self) -> bytes:
        """A translation table that maps separators to spaces and optionally lowercases ASCII."""
        table = bytes(
            code if is_word else SPACE
            for code, is_word in enumerate(byte_class(self.pattern))
        )
        return table.lower() if self.lower_ascii else table


NON_WHITESPACE = WordRule(r"[^\x20\x09-\x0D]+")
NON_WHITESPACE_LOWER = WordRule(NON_WHITESPACE.pattern, lower_ascii=True)
ALPHANUMERIC_LOWER = WordRule(
    r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + GOLDEN
    mixed ^= mixed >> 30
    mixed *= FIRST_MIXER
    mixed ^= mixed >> 27
    mixed *= SECOND_MIXER
    mixed ^= mixed >> 31
    return mixed


def hash_with_tags(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Combine each hash with its 64-bit tag into a composite hash."""
    return hashes + tags.view(np.uint64) * GOLDEN


def hash_runs(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute order-sensitive rolling hashes of ranges of ``hashes`` in constant time per range."""
    powers = np.cumprod(np.full(len(hashes) + 1, SECOND_MIXER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(SECOND_MIXER, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])


def hash_bytes(
    data: bytes, starts: np.ndarray, stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Each seed selects a different hash function."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    chunk_counts = np.maximum((stops - starts + 7) >> 3, 1)
    range_indices, chunk_indices = expand_runs(chunk_counts)
    offsets = starts[range_indices] + 8 * chunk_indices
    remaining = stops[range_indices] - offsets
    hashes = mix64(
        hash_with_tags(
            uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)],
            remaining + (seed << 32),
        )
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[counts_to_offsets(chunk_counts)]))


class Words:
    """The words of a text column, indexed consecutively across all texts.

    ``raw`` holds the UTF-8 bytes of the texts, each followed by a newline, and ``text_bytes``
    holds their byte offsets. Word ``i`` spans the bytes from ``starts[i]`` to ``stops[i]``. Text
    ``t`` has ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, rule: WordRule = NON_WHITESPACE):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, self.text_bytes = from_binaries(terminated_texts, np.uint8)
        self.raw = data.tobytes()
        self._folded = self.raw.translate(rule.table)
        self._inside = np.frombuffer(self._folded, np.uint8) != SPACE
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.stops = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_bytes)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        """The words as an Arrow string array."""
        word_bytes = np.frombuffer(self._folded, np.uint8)[self._inside]
        words = to_binaries(word_bytes, counts_to_offsets(self.stops - self.starts))
        return words.view(pa.large_string()).cast(pa.string())

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_bytes(self._folded, self.starts, self.stops, seed)

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``raw`` that match a ``byte_class`` table."""
        return np.frombuffer(self.raw.translate(table), bool)

    def place_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its text."""
        return word_indices - self.offsets[self.text_of[word_indices]]

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words within a single text."""
        text_indices, positions = expand_runs(np.maximum(self.counts - size + 1, 0))
        return self.offsets[text_indices] + positions

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle word ranges. A non-empty text under ``size`` words yields one shingle."""
        text_indices, positions = expand_runs(
            np.maximum(self.counts - size + 1, self.counts > 0)
        )
        starts = self.offsets[text_indices] + positions
        return starts, starts + np.minimum(self.counts, size)[text_indices]

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and start and stop byte offsets of each line, even if blank."""
        stops = np.flatnonzero(np.frombuffer(self.raw, np.uint8) == NEWLINE)
        starts = np.concatenate([[0], stops[:-1] + 1])
        return np.searchsorted(self.text_bytes, starts, "right") - 1, starts, stops

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Join the words in each range with single spaces."""
        phrase_indices, positions = expand_runs(stops - starts)
        phrase_words = self.strings.take(starts[phrase_indices] + positions)
        return pc.binary_join(
            to_lists(phrase_words, counts_to_offsets(stops - starts)), " "
        )
