"""Plan sequence packing from a histogram of chunk lengths (Krell et al. 2021).

The histogram has one bin per length, so planning cost does not grow with the number of documents.
"""

from collections import Counter

import numpy as np

from clickodds.llm.batches import expand_runs

# Maps each pattern (the chunk lengths in one sequence) to the number of sequences that use it.
Plan = Counter[tuple[int, ...]]

# The fit has converged when no pattern's repeat count would increase by this much.
TOLERANCE = 1e-3
STEPS_PER_LENGTH = 4
# Candidate cutoffs, as fractions of a sequence, for reserving short chunks for the best-fit pass.
RESERVED_FRACTIONS = (0, 1 / 12, 1 / 6, 1 / 4, 1 / 3)


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Pack ``histogram[n]`` chunks of each length ``n`` into sequences of ``len(histogram) - 1``.

    Repeat counts of the patterns that fill a sequence exactly are fitted to the histogram and
    rounded down, and the remainder is packed by best fit. Three-chunk patterns can consume short
    chunks that would otherwise fill the padding next to long remaining chunks, so those with the
    shortest chunks are dropped when that reduces the number of sequences.
    """
    patterns = exact_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    shortest = patterns[:, -1]
    masks = (
        (shortest == 0) | (shortest > frac * len(histogram))
        for frac in RESERVED_FRACTIONS
    )
    return min(
        (_round_to_plan(patterns, repeats * mask, histogram) for mask in masks),
        key=Counter.total,
    )


def _round_to_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Plan:
    plan, remaining = Plan(), histogram.copy()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        length_counts = Counter(patterns[index][patterns[index] > 0].tolist())
        max_repeats = min(
            remaining[length] // copies for length, copies in length_counts.items()
        )
        if count := int(min(repeats[index] + TOLERANCE, max_repeats)):
            plan[tuple(length_counts.elements())] = count
            for length, copies in length_counts.items():
                remaining[length] -= copies * count
    return plan + best_fit(remaining)


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all ways to fill a sequence exactly with up to three observed lengths, zero-padded."""
    capacity = len(histogram) - 1
    shortest = np.arange(capacity // 3 + 1)
    shortest, step = expand_runs((capacity - shortest) // 2 - shortest + 1)
    patterns = np.stack(
        [capacity - 2 * shortest - step, shortest + step, shortest], axis=1
    )
    return patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts by non-negative least squares (Lawson-Hanson active-set method).

    Each length's residual is weighted by that length, because short chunks are easy to place later.
    The solution uses no more patterns than there are lengths, so little is lost in rounding.
    """
    solver = _ActiveSet(patterns, histogram)
    for _ in range(STEPS_PER_LENGTH * len(histogram) if len(patterns) else 0):
        gains = solver.gains()
        if gains.max() < TOLERANCE:
            break
        solver.admit(int(gains.argmax()))
    repeats = np.zeros(len(patterns))
    repeats[solver.chosen] = solver.repeats
    return repeats


class _ActiveSet:
    """Solver state: the active patterns, their repeat counts, and their inverse Gram matrix."""

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray):
        self.lengths = np.ascontiguousarray(patterns.T)
        self.histogram = histogram
        self.weights = np.arange(len(histogram)) / (len(histogram) - 1)
        copies = (self.lengths[:, None] == self.lengths).sum(axis=0)
        self.norms = (self.weights[self.lengths] * copies).sum(axis=0)
        self.chosen = np.zeros(0, int)
        self.repeats = np.zeros(0)
        self._inverse = np.zeros((len(histogram), len(histogram)))

    def gains(self) -> np.ndarray:
        """Return the optimal change in each pattern's repeat count, holding the others fixed."""
        return self._misfit()[self.lengths].sum(axis=0) / self.norms

    def admit(self, pattern: int) -> None:
        """Add a pattern to the active set and refit, dropping patterns whose counts reach zero."""
        n_active = len(self.chosen)
        column = self.weights * np.bincount(
            self.lengths[:, pattern], minlength=len(self.weights)
        )
        gram_column = column[self.lengths[:, self.chosen]].sum(axis=0)
        border = np.append(self._inverse[:n_active, :n_active] @ gram_column, -1.0)
        self._inverse[n_active] = self._inverse[:, n_active] = 0
        self._add_outer(border, 1 / (self.norms[pattern] - gram_column @ border[:-1]))
        self.chosen, self.repeats = np.append(self.chosen, pattern), np.append(
            self.repeats, 0.0
        )
        while n_active := len(self.chosen):
            neg_gradient = self._misfit()[self.lengths[:, self.chosen]].sum(axis=0)
            delta = self._inverse[:n_active, :n_active] @ neg_gradient
            step_limits = np.divide(
                self.repeats, -delta, out=np.full(n_active, np.inf), where=delta < 0
            )
            self.repeats = np.maximum(
                self.repeats + min(step_limits.min(), 1.0) * delta, 0
            )
            if step_limits.min() >= 1:
                return
            self._drop(int(step_limits.argmin()))

    def _misfit(self) -> np.ndarray:
        lengths = self.lengths[:, self.chosen].ravel()
        fitted_counts = np.bincount(
            lengths, np.tile(self.repeats, 3), len(self.histogram)
        )
        return self.weights * (self.histogram - fitted_counts)

    def _drop(self, index: int) -> None:
        last = len(self.chosen) - 1
        self._add_outer(
            self._inverse[index, : last + 1].copy(), -1 / self._inverse[index, index]
        )
        self._inverse[index] = self._inverse[last]
        self._inverse[:, index] = self._inverse[:, last]
        self.chosen[index], self.repeats[index] = self.chosen[last], self.repeats[last]
        self.chosen, self.repeats = self.chosen[:last], self.repeats[:last]

    def _add_outer(self, vector: np.ndarray, scale: float) -> None:
        self._inverse[: len(vector), : len(vector)] += np.outer(scale * vector, vector)


def best_fit(histogram: np.ndarray) -> Plan:
    """Pack chunks by best-fit decreasing, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_space: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in histogram]
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            space = next(
                (space for space in range(length, capacity) if by_space[space]),
                capacity,
            )
            lengths, count = (
                by_space[space].pop() if space < capacity else ((), remaining)
            )
            copies = min(space // length, remaining)
            n_filled = min(count, remaining // copies)
            by_space[space - copies * length].append(
                (lengths + (length,) * copies, n_filled)
            )
            if lengths and n_filled < count:
                by_space[space].append((lengths, count - n_filled))
            remaining -= copies * n_filled
    plan = Plan()
    for lengths, count in (entry for entries in by_space for entry in entries):
        plan[lengths] += count
    return plan
