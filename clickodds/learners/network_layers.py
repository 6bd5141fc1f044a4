"""Forward and backward passes of the embedding network on one mini-batch.

All parameters are stored in one flat float32 vector, so they can be updated, transferred and
averaged together.

As training progresses, most ReLU units output zero for every row of a batch. These inactive
("silent") units contribute nothing to the forward pass and receive no gradient, so the matrix
multiplications skip them.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Selecting the active units requires a copy, which pays off once this fraction of a layer is
# inactive.
MIN_SILENT_SHARE = 0.125

UnitIndex = np.ndarray | slice


@dataclass(frozen=True)
class Layers:
    """Concatenated per-input embeddings, followed by ReLU layers and a single log-odds output.

    ``levels`` is the cardinality of each categorical input. If ``skip_silent`` is false, the
    gradient computation includes inactive units.
    """

    levels: tuple[int, ...]
    width: int
    hidden: tuple[int, ...]
    skip_silent: bool = True

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        params = np.zeros(sum(map(math.prod, self._shapes())), dtype=np.float32)
        embeddings, dense_layers = self._views(params)
        embeddings[:] = rng.uniform(-0.05, 0.05, embeddings.shape)
        for kernel, _ in dense_layers:
            limit = math.sqrt(6 / sum(kernel.shape))
            kernel[:] = rng.uniform(-limit, limit, kernel.shape)
        return params

    def chances(self, params: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row.

        No units are skipped, so even floating-point rounding is independent of the other rows.
        """
        embeddings, (*hidden_layers, (output_kernel, output_bias)) = self._views(params)
        x = embeddings[self._embedding_rows(codes)].reshape(len(codes), -1)
        for kernel, bias in hidden_layers:
            x = x @ kernel
            np.maximum(np.add(x, bias, out=x), 0, out=x)
        return _sigmoid((x @ output_kernel + output_bias).astype(np.float64)).ravel()

    def batch_chances(self, params: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the same probabilities as ``chances`` up to rounding, sharing work across rows.

        The first layer multiplies each distinct category's embedding once, and later layers skip
        inactive units.
        """
        embeddings, ((kernel, bias), *later_layers) = self._views(params)
        x = np.tile(bias, (len(codes), 1))
        for rows, block in zip(
            self._embedding_rows(codes).T, np.split(kernel, len(self.levels))
        ):
            unique_rows, inverse = np.unique(rows, return_inverse=True)
            x += (embeddings[unique_rows] @ block).take(inverse, axis=0)
        for kernel, bias in later_layers:
            units = _active_units(np.maximum(x, 0, out=x))
            x = _take_columns(x, units) @ kernel[units] + bias
        return _sigmoid(x.astype(np.float64)).ravel()

    def gradient(
        self,
        params: np.ndarray,
        codes: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Compute the gradient of the summed weighted log loss, with dropout between layers."""
        cache, log_odds = self._forward(params, codes, dropout, rng)
        grad = np.zeros_like(params)
        embedding_grads, dense_grads = self._views(grad)
        delta = (sample_weight * (_sigmoid(log_odds.ravel()) - labels)).astype(
            params.dtype
        )[:, None]
        output_units = slice(None)
        for (units, x, kernel), (kernel_grad, bias_grad) in zip(
            cache[::-1], dense_grads[::-1]
        ):
            kernel_grad[units] = _scatter_columns(
                x.T @ delta, output_units, len(bias_grad)
            )
            bias_grad[output_units] = delta.sum(axis=0)
            delta = delta @ _take_columns(kernel, output_units).T
            delta *= x != 0
            delta /= 1 - dropout
            output_units = units
        flat_indices = self._embedding_rows(codes)[..., None] * self.width + np.arange(
            self.width
        )
        np.add.at(embedding_grads.ravel(), flat_indices.ravel(), delta.ravel())
        return grad

    def _forward(
        self,
        params: np.ndarray,
        codes: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> tuple[list[tuple[UnitIndex, np.ndarray, np.ndarray]], np.ndarray]:
        """Run the forward pass and return the backpropagation cache and the log-odds.

        The cache holds each dense layer's active input units, their activations and their weights.
        """
        embeddings, dense_layers = self._views(params)
        cache = []
        x = embeddings[self._embedding_rows(codes)].reshape(len(codes), -1)
        for depth, (kernel, bias) in enumerate(dense_layers):
            if depth > 0:
                np.maximum(x, 0, out=x)
            if dropout:
                x *= rng.random(x.shape, dtype=np.float32) >= dropout
                x /= 1 - dropout
            units = _active_units(x) if self.skip_silent else slice(None)
            x, kernel = _take_columns(x, units), kernel[units]
            cache.append((units, x, kernel))
            x = x @ kernel
            x += bias
        return cache, x

    def _embedding_rows(self, codes: np.ndarray) -> np.ndarray:
        return codes + np.cumsum([0, *self.levels[:-1]])

    def _shapes(self) -> list[tuple[int, ...]]:
        shapes = [(sum(self.levels), self.width)]
        for fan_in, fan_out in pairwise(
            [len(self.levels) * self.width, *self.hidden, 1]
        ):
            shapes += [(fan_in, fan_out), (fan_out,)]
        return shapes

    def _views(
        self, flat: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        shapes = self._shapes()
        chunks = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        embeddings, *dense_views = (
            chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)
        )
        return embeddings, list(zip(dense_views[::2], dense_views[1::2]))


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with the default decay rates."""

    def __init__(self, size: int):
        self.mean = np.zeros(size, dtype=np.float32)
        self.square = np.zeros(size, dtype=np.float32)
        self.steps = 0

    def update(self, params: np.ndarray, grad: np.ndarray, rate: float) -> None:
        """Update ``params`` in place, overwriting ``grad`` as a scratch buffer."""
        self.steps += 1
        self.mean *= 0.9
        self.mean += grad
        self.square *= 0.999
        self.square += np.square(grad, out=grad)
        mean_scale = 0.1 / (1 - 0.9**self.steps)
        square_scale = 0.001 / (1 - 0.999**self.steps)
        step = np.sqrt(self.square, out=grad)
        step += 1e-4
        np.divide(self.mean, step, out=step)
        step *= rate * mean_scale / math.sqrt(square_scale)
        params -= step


def _active_units(activations: np.ndarray) -> UnitIndex:
    units = np.flatnonzero(activations.any(axis=0))
    return (
        units
        if len(units) <= (1 - MIN_SILENT_SHARE) * activations.shape[1]
        else slice(None)
    )


def _take_columns(matrix: np.ndarray, units: UnitIndex) -> np.ndarray:
    return matrix if isinstance(units, slice) else matrix.take(units, axis=1)


def _scatter_columns(matrix: np.ndarray, units: UnitIndex, width: int) -> np.ndarray:
    """Invert ``_take_columns``, filling the unselected columns with zeros."""
    if isinstance(units, slice):
        return matrix
    source_indices = np.full(width, len(units))
    source_indices[units] = np.arange(len(units))
    return np.pad(matrix, ((0, 0), (0, 1))).take(source_indices, axis=1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
