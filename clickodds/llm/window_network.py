"""Forward and backward passes of a network that predicts a masked word from its context window.

All parameters are stored in one flat float32 vector so they can be transferred and averaged together.
"""

import math
from collections import deque
from dataclasses import dataclass, field, replace
from itertools import accumulate, pairwise

import numpy as np

from clickodds.learners.network_layers import Adam
from clickodds.llm.batches import run_start_mask

MAX_LOGIT = 60

RowIndex = np.ndarray | slice


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``radius`` tokens on each side, one hidden layer and a hierarchical softmax.

    The first softmax selects one of ``groups`` groups, and the second one of its ``groups`` members
    (Goodman 2001). Binary trees below the members have ``forks`` internal nodes in total, each
    adding one token to the vocabulary (Morin and Bengio 2005), so the cost per window is logarithmic
    in the vocabulary size. The id ``units`` is the padding token used at text boundaries.

    ``places`` holds the tree position of each internal node, then of each token. Positions number
    the members first, then the two children of each internal node. If it is omitted, positions are
    assigned sequentially, which gives a roughly balanced tree.
    """

    radius: int = 2
    width: int = 16
    hidden: int = 32
    groups: int = 64
    forks: int = 0
    places: np.ndarray | None = field(default=None, compare=False, repr=False)

    @property
    def units(self) -> int:
        return self.groups**2 + self.forks

    def sized_for(self, counts: np.ndarray) -> "WindowNetwork":
        """Return a network that minimizes expected path length for these counts (Huffman 1952).

        Each node merges the two rarest subtrees, so rare words add no cost to frequent ones.
        """
        n_members = self.groups**2
        n_internal = len(counts) - n_members
        order = np.argsort(counts, kind="stable")
        smoothed = counts[order] + 0.1
        leaves = deque(zip(smoothed.tolist(), (order + n_internal).tolist()))
        merged = deque()
        positions = np.empty(n_internal + len(counts), np.int32)
        for parent in reversed(range(n_internal)):
            total = 0
            for side in (0, 1):
                queue = (
                    merged
                    if not leaves or (merged and merged[0] < leaves[0])
                    else leaves
                )
                count, node = queue.popleft()
                positions[node] = n_members + 2 * parent + side
                total += count
            merged.append((total, parent))
        positions[sorted(node for _, node in leaves + merged)] = range(n_members)
        return replace(self, forks=n_internal, places=positions)

    def initial(self, counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution."""
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, w_hidden, _, _, group_bias, _, member_bias, w_tree = self._views(
            parameters
        )
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        w_hidden[:] = rng.normal(0, len(w_hidden) ** -0.5, w_hidden.shape)
        roots, levels = self.paths(np.arange(self.units))
        branch_counts = np.zeros(2 * self.forks)
        for token_ids, branches in levels:
            np.add.at(branch_counts, branches, counts[token_ids] + 0.1)
        w_tree[:, -1] = np.log(branch_counts[1::2] / branch_counts[::2])
        smoothed = np.bincount(roots, counts + 0.1).reshape(self.groups, self.groups)
        group_bias[:] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        member_bias[:] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return parameters

    def windows(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a sliding window view of the padded texts and the row centered on each token."""
        text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        rows = np.arange(len(token_ids)) + text_indices * self.radius
        padded = np.full(
            len(token_ids) + len(offsets) * self.radius + 1, self.units, np.uint32
        )
        padded[rows + self.radius] = token_ids
        return (
            np.lib.stride_tricks.sliding_window_view(padded, 2 * self.radius + 1),
            rows,
        )

    def paths(
        self, token_ids: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return each token's root member and, per tree level, the input indices and branches.

        A branch is encoded as twice the internal node index plus the child taken (0 or 1).
        """
        nodes = self._place_of(token_ids.astype(np.intp) + self.forks)
        levels = []
        while len(active_rows := np.flatnonzero(nodes >= self.groups**2)):
            branches = nodes[active_rows] - self.groups**2
            levels.append((active_rows, branches))
            nodes[active_rows] = self._place_of(branches >> 1)
        return nodes, levels

    def log_chances(self, parameters: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the log-probability of each window's center token given its context."""
        forward = _ForwardPass(self, self._views(parameters), windows)
        log_probs = (forward.group.log_chances + forward.member.log_chances).astype(
            np.float64
        )
        np.add.at(
            log_probs, forward.forks.rows, forward.forks.log_chances.astype(np.float64)
        )
        result = np.empty(len(windows))
        result[forward.order] = log_probs
        return result

    def gradient(self, parameters: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the windows."""
        result = np.zeros_like(parameters)
        gradients = self.row_gradients(parameters, windows)
        for table, (rows, values) in zip(self.tables(result), gradients):
            table[rows] = values
        return result

    def tables(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, the fixed-size layers and the tree node weights."""
        embeddings, *_, w_tree = self._views(parameters)
        return [
            embeddings,
            parameters[embeddings.size : len(parameters) - w_tree.size],
            w_tree,
        ]

    def row_gradients(
        self, parameters: np.ndarray, windows: np.ndarray
    ) -> list[tuple[RowIndex, np.ndarray]]:
        """Return the sparse gradient of each of the ``tables`` as (row indices, values)."""
        views = _, w_hidden, _, w_group, _, w_member, _, w_tree = self._views(
            parameters
        )
        forward = _ForwardPass(self, views, windows)
        d_layers = np.zeros(sum(view.size for view in views[1:-1]), parameters.dtype)
        d_w_hidden, d_bias, d_w_group, d_group_bias, d_w_member, d_member_bias = (
            _unflatten(d_layers, self._shapes()[1:-1])
        )
        d_group_logits = forward.group.turn_into_errors()
        forward.member.turn_into_errors()
        d_w_group[:], d_group_bias[:] = (
            forward.hidden.T @ d_group_logits,
            d_group_logits.sum(axis=0),
        )
        d_hidden = np.empty_like(forward.hidden)
        w_member_t = w_member.transpose(0, 2, 1)
        for group, rows, hidden, d_member_logits in forward.by_group:
            hidden.T.dot(d_member_logits, d_w_member[group])
            np.add.reduce(d_member_logits, 0, None, d_member_bias[group])
            d_member_logits.dot(w_member_t[group], d_hidden[rows])
        d_hidden += d_group_logits @ w_group.T
        decisions = forward.forks
        d_tree_logits = forward.forks.errors()[:, None]
        d_tree_inputs = d_tree_logits * decisions.weights[:, :-1]
        for level in decisions.levels:
            rows = decisions.rows[level]
            _put_rows(
                d_hidden, rows, d_hidden.take(rows, axis=0) + d_tree_inputs[level]
            )
        d_w_tree = np.multiply(d_tree_logits, decisions.inputs, out=decisions.inputs)
        d_hidden *= forward.hidden > 0
        d_w_hidden[:], d_bias[:] = forward.embedded.T @ d_hidden, d_hidden.sum(axis=0)
        return [
            _sums_by_row(
                forward.context.ravel(), (d_hidden @ w_hidden.T).reshape(-1, self.width)
            ),
            (slice(None), d_layers),
            _sums_by_row(decisions.numbers, d_w_tree),
        ]

    def _place_of(self, nodes: np.ndarray) -> np.ndarray:
        return nodes if self.places is None else self.places.take(nodes).astype(np.intp)

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.units + 1, self.width),
            (2 * self.radius * self.width, self.hidden),
            (self.hidden,),
            (self.hidden, self.groups),
            (self.groups,),
            (self.groups, self.hidden, self.groups),
            (self.groups, self.groups),
            (self.forks, self.hidden + 1),
        ]

    def _views(self, flat: np.ndarray) -> list[np.ndarray]:
        return _unflatten(flat, self._shapes())


class SparseAdam:
    """Adam optimizer for sparse updates, with cost proportional to the number of updated rows.

    A row's two moment estimates are assigned the next free slots on its first update, so no memory
    is touched for rows that are never updated.
    """

    def __init__(self, table: np.ndarray):
        self._table = table
        self._moments = np.zeros((2 * len(table), *table.shape[1:]), table.dtype)
        self._slots = np.full(len(table), -1, np.int32)
        self._taken = 0
        self._rule = Adam(0)

    def update(self, rows: RowIndex, gradient: np.ndarray, rate: float) -> None:
        """Update ``rows``: distinct rows of a matrix, or the same slice of any table every step."""
        optimizer = self._rule
        if isinstance(rows, slice):
            optimizer.mean, optimizer.square = self._moments.reshape(
                2, *self._table.shape
            )[:, rows]
            optimizer.update(self._table[rows], gradient, rate)
            return
        slots = self._slots.take(rows).astype(np.intp)
        unassigned = np.flatnonzero(slots < 0)
        slots[unassigned] = self._slots[rows[unassigned]] = self._taken + 2 * np.arange(
            len(unassigned)
        )
        self._taken += 2 * len(unassigned)
        moment_slots = np.array([slots, slots + 1])
        values = self._table.take(rows, axis=0)
        optimizer.mean, optimizer.square = moments = self._moments.take(
            moment_slots, axis=0
        )
        optimizer.update(values, gradient, rate)
        _put_rows(self._table, rows, values)
        _put_rows(self._moments, moment_slots.ravel(), moments)


class _ForwardPass:
    """Activations for a batch of windows, sorted by the center token's root member (``order``).

    ``by_group`` holds each group's rows and its views of ``hidden`` and the ``member`` softmax.
    """

    def __init__(
        self, network: WindowNetwork, views: list[np.ndarray], windows: np.ndarray
    ):
        (
            embeddings,
            w_hidden,
            bias,
            w_group,
            group_bias,
            w_member,
            member_bias,
            w_tree,
        ) = views
        roots, levels = network.paths(windows[:, network.radius])
        roots, self.order = _stable_sort_with_indices(roots)
        windows = windows.take(self.order, axis=0)
        self.context = np.delete(windows, network.radius, axis=1).astype(np.intp)
        self.embedded = embeddings.take(self.context, axis=0).reshape(len(windows), -1)
        self.hidden = self.embedded @ w_hidden
        self.hidden += bias
        np.maximum(self.hidden, 0, out=self.hidden)

        ranks = np.empty_like(self.order)
        ranks[self.order] = np.arange(len(ranks))
        inputs = np.column_stack(
            [self.hidden, np.ones(len(windows), self.hidden.dtype)]
        )
        self.forks = _BinaryDecisions(
            w_tree, inputs, [(ranks.take(rows), branches) for rows, branches in levels]
        )

        groups = roots // network.groups
        bounds = pairwise(groups.searchsorted(np.arange(network.groups + 1)).tolist())
        logits = np.empty((len(windows), network.groups), self.hidden.dtype)
        self.by_group = [
            (group, rows := slice(start, stop), self.hidden[rows], logits[rows])
            for group, (start, stop) in enumerate(bounds)
            if start < stop
        ]
        for group, _, hidden, member_logits in self.by_group:
            hidden.dot(w_member[group], member_logits)
        logits += member_bias.take(groups, axis=0)
        self.member = _Softmax(logits, roots - groups * network.groups)
        logits = self.hidden @ w_group
        logits += group_bias
        self.group = _Softmax(logits, groups)


class _Softmax:
    """Row-wise softmax with true classes ``targets``. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._right = np.arange(0, logits.size, logits.shape[1]) + targets
        target_logits = logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits).take(self._right)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)
        self.log_chances = target_logits - np.log(self._totals)

    def turn_into_errors(self) -> np.ndarray:
        self._odds /= self._totals[:, None]
        self._odds.ravel()[self._right] -= 1
        return self._odds


class _BinaryDecisions:
    """Binary decisions concatenated across tree ``levels``. ``rows`` maps each to its input row."""

    def __init__(
        self,
        w_tree: np.ndarray,
        inputs: np.ndarray,
        levels: list[tuple[np.ndarray, np.ndarray]],
    ):
        offsets = accumulate((len(rows) for rows, _ in levels), initial=0)
        self.levels = [slice(*pair) for pair in pairwise(offsets)]
        rows, branches = map(np.concatenate, zip(np.empty((2, 0), np.intp), *levels))
        self.rows, self.numbers = rows, branches >> 1
        self.weights = w_tree.take(self.numbers, axis=0)
        self.inputs = inputs.take(rows, axis=0)
        self._signs = (2 * (branches & 1) - 1).astype(inputs.dtype)
        logits = self._signs * np.einsum("ij,ij->i", self.weights, self.inputs)
        self.log_chances = -np.log1p(np.exp(-np.clip(logits, -MAX_LOGIT, MAX_LOGIT)))

    def errors(self) -> np.ndarray:
        return self._signs * np.expm1(self.log_chances)


def _unflatten(flat: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
    return [
        flat[start:stop].reshape(shape) for (start, stop), shape in zip(bounds, shapes)
    ]


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Set ``table[rows] = values``, copying each row as one item, which is several times faster."""
    row_dtype = np.dtype(f"V{table.shape[1] * table.itemsize}")
    if len(rows):
        table.view(row_dtype).put(rows, values.view(row_dtype))


def _stable_sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return small integers stably sorted with their original indices, using one packed sort."""
    index_bits = len(values).bit_length()
    packed = (values << index_bits) + np.arange(len(values))
    packed = np.sort(
        packed.astype(np.int32) if packed.max(initial=0) < 2**31 else packed
    )
    return (packed >> index_bits).astype(np.intp), (
        packed & (2**index_bits - 1)
    ).astype(np.intp)


def _sums_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum values by row. Most rows occur once, so copy the first value and add only duplicates."""
    sorted_rows, order = _stable_sort_with_indices(rows)
    is_first = run_start_mask(sorted_rows)
    sums = values.take(order[is_first], axis=0)
    duplicates = np.flatnonzero(~is_first)
    output_rows = duplicates - np.arange(1, len(duplicates) + 1)
    width = values.shape[1]
    flat_indices = (output_rows[:, None] * width + np.arange(width)).ravel()
    np.add.at(
        sums.ravel(), flat_indices, values.take(order[duplicates], axis=0).ravel()
    )
    return sorted_rows[is_first], sums
