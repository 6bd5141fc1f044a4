"""Static range asymmetric numeral systems (rANS; Duda 2013) with interleaved coders (Giesen 2014).

A run of ids is split into blocks that share one frequency table. Within a block, ``LANES``
interleaved coders write to one stream of 32-bit words. Their final states and the stream offset form
the block's checkpoint, which together with the table lets the block be decoded independently. Each
step is vectorized across all lanes of all blocks.
"""

import zlib
from dataclasses import dataclass

import numpy as np

from clickodds.llm.batches import counts_to_offsets

LANES = 32
STEPS = 512
BLOCK_IDS = LANES * STEPS
PRECISION = 20
SLOTS = 1 << PRECISION
WORD_BITS = 32
# States stay in [STATE_LOWER_BOUND, STATE_LOWER_BOUND << WORD_BITS).
STATE_LOWER_BOUND = 1 << 31

# Storage dtype for each array of an encoded run.
STORAGE_DTYPES = {
    "symbols": "<u4",
    "frequencies": "<u4",
    "states": "<u8",
    "word_offsets": "<i8",
    "checksums": "<u4",
    "words": "<u4",
}


class CorruptDataError(ValueError):
    """Stored ids do not match their checksum."""


@dataclass(frozen=True)
class EncodedRun:
    """Encoded ids: a frequency table, per-block checkpoints and CRC-32s of the ids, and the word stream."""

    length: int
    symbols: np.ndarray
    frequencies: np.ndarray
    states: np.ndarray
    word_offsets: np.ndarray
    checksums: np.ndarray
    words: np.ndarray


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to positive frequencies that sum to exactly ``SLOTS``."""
    if len(counts) > SLOTS:
        raise ValueError(f"a frequency table holds {SLOTS} different ids at most")
    scaled_offsets = counts_to_offsets(counts) * (SLOTS - len(counts)) // counts.sum()
    return 1 + np.diff(scaled_offsets)


def encode(ids: np.ndarray) -> EncodedRun:
    """Encode a non-empty array of little-endian 32-bit ids using its own symbol frequencies."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    frequencies = normalize_frequencies(counts[symbols])
    # Pad the last block with a symbol that spans all slots and therefore leaves the state unchanged.
    pad_symbol = len(counts)
    freqs, cum_freqs = np.zeros((2, pad_symbol + 1), np.uint64)
    freqs[symbols], freqs[pad_symbol] = frequencies, SLOTS
    cum_freqs[symbols] = counts_to_offsets(frequencies)[:-1]

    n_blocks = -(-len(ids) // BLOCK_IDS)
    n_steps = _step_count(len(ids))
    padded = np.full((n_blocks, n_steps, LANES), pad_symbol, np.uint32)
    padded.ravel()[: len(ids)] = ids
    states = np.full((n_blocks, LANES), STATE_LOWER_BOUND, np.uint64)
    words = np.empty(padded.shape, np.uint32)
    is_emitted = np.empty(padded.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = padded[:, step].astype(np.intp)
        frequency = freqs[symbol]
        needs_renorm = states >= frequency * (
            (STATE_LOWER_BOUND >> PRECISION) << WORD_BITS
        )
        words[:, step], is_emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> WORD_BITS, states), frequency
        )
        states = (quotient << PRECISION) + remainder + cum_freqs[symbol]
    word_offsets = counts_to_offsets(is_emitted.sum(axis=(1, 2)))[:-1]
    table = (symbols, frequencies)
    checkpoints = (states.ravel(), word_offsets)
    return EncodedRun(
        len(ids), *table, *checkpoints, _checksums(ids), words[is_emitted]
    )


def decode(run: EncodedRun, start: int, stop: int) -> np.ndarray:
    """Return the ids in ``[start, stop)``, decoding and verifying only the blocks that contain them."""
    first_block = start // BLOCK_IDS
    end_block = -(-stop // BLOCK_IDS)
    if run.frequencies.sum() != SLOTS:
        raise CorruptDataError("the frequency table does not add up")
    symbol_index_by_slot = np.repeat(
        np.arange(len(run.symbols), dtype=np.int32), run.frequencies
    )
    freqs = run.frequencies.astype(np.uint64)
    cum_freqs = np.cumsum(freqs) - freqs
    words = np.append(run.words, np.uint32(0))

    states = run.states.reshape(-1, LANES)[first_block:end_block]
    last_offset = run.word_offsets[first_block:end_block, None] - 1
    ids = np.empty((end_block - first_block, _step_count(run.length), LANES), "<u4")
    for step in range(ids.shape[1]):
        slot = states & (SLOTS - 1)
        symbol_index = symbol_index_by_slot[slot.view(np.int64)].astype(np.intp)
        ids[:, step] = run.symbols[symbol_index]
        states = (
            freqs[symbol_index] * (states >> PRECISION) + slot - cum_freqs[symbol_index]
        )
        needs_renorm = states < STATE_LOWER_BOUND
        offsets = last_offset + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm,
            (states << WORD_BITS) | words.take(offsets, mode="clip"),
            states,
        )
        last_offset = offsets[:, -1:]

    n_skipped = first_block * BLOCK_IDS
    decoded = ids.ravel()[: run.length - n_skipped]
    if len(
        corrupt_blocks := np.flatnonzero(
            _checksums(decoded) != run.checksums[first_block:end_block]
        )
    ):
        raise CorruptDataError(
            f"block {first_block + corrupt_blocks[0]} does not match its checksum"
        )
    return decoded[start - n_skipped : stop - n_skipped]


def _step_count(length: int) -> int:
    return min(STEPS, -(-length // LANES))


def _checksums(ids: np.ndarray) -> np.ndarray:
    blocks = (ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS))
    return np.array([zlib.crc32(block) for block in blocks], np.uint32)
