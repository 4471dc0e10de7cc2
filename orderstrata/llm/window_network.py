"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one softsign layer. The output is a
two-level hierarchical softmax, first over token classes and then within the class (Goodman,
"Classes for Fast Maximum Entropy Training", 2001). It is exactly normalised at a fraction of the
cost of a full softmax.

A window is a row of token ids: the target first, then its context tokens from left to right.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

# Logits are computed in base 2, since exp2 costs half as much as exp.
_BITS_PER_NAT = math.log2(math.e)
# Clipping to this limit prevents float32 overflow and keeps probabilities from underflowing to zero.
_LOGIT_LIMIT = 40 * _BITS_PER_NAT

# Sized so that BLAS multiplies a tile without repacking it and a block's activations fit in cache.
_WINDOWS_PER_TILE = 480
_WINDOWS_PER_BLOCK = 3 * _WINDOWS_PER_TILE


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. ``reach`` is the number of context tokens on each side."""

    reach: int = 2
    embedding: int = 12
    hidden: int = 32
    classes: int = 64
    class_size: int = 64

    @property
    def tokens(self) -> int:
        """The output vocabulary size. The next id is reserved for padding at text boundaries."""
        return self.classes * self.class_size

    def layers(self) -> list[tuple[int, ...]]:
        """Return the shapes of the embeddings, the hidden layer and the two output layers."""
        return [
            (self.tokens + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden, self.classes),
            (self.classes, self.hidden, self.class_size),
        ]


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    damping: np.ndarray
    class_odds: np.ndarray
    member_odds: np.ndarray
    class_rows: list[tuple[int, slice]]


class WindowNetwork:
    """A network whose layers are views of one flat ``weights`` array, updated in place by training.

    The last hidden unit is fixed at one, so its outgoing weights act as the output biases.
    """

    def __init__(self, config: NetworkConfig, weights: np.ndarray | None = None):
        sizes = [math.prod(layer_shape) for layer_shape in config.layers()]
        self.shape = config
        self.weights = np.zeros(sum(sizes), np.float32) if weights is None else weights
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.embeddings, self.to_hidden, self.to_class, self.to_member = (
            part.reshape(layer_shape)
            for part, layer_shape in zip(parts, config.layers(), strict=True)
        )

    def __reduce__(self):
        return type(self), (self.shape, self.weights)

    @classmethod
    def from_counts(
        cls, config: NetworkConfig, counts: np.ndarray, seed: int = 0
    ) -> Self:
        """Initialise a network that predicts the smoothed unigram distribution of ``counts``."""
        network = cls(config)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        network.to_hidden[:] = rng.normal(
            0, len(network.to_hidden) ** -0.5, network.to_hidden.shape
        )
        smoothed = counts.reshape(config.classes, config.class_size) + 0.1
        network.to_class[-1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        network.to_member[:, -1] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each target token given its context."""
        result = np.empty(len(windows))
        for indices, block in self._blocks(windows):
            state = self._forward(block)
            classes, members = np.divmod(block[:, 0], self.shape.class_size)
            result[indices] = _target_log_probs(
                state.class_odds, classes
            ) + _target_log_probs(state.member_odds, members)
        return result

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, laid out like ``weights``."""
        grads = WindowNetwork(self.shape)
        for _, block in self._blocks(windows):
            self._backward(block, grads)
        return grads.weights

    def _blocks(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the original row indices and the windows of each block, sorted by target class."""
        order = (
            (windows[:, 0] // self.shape.class_size)
            .astype(np.uint16)
            .argsort(kind="stable")
        )
        for start in range(0, len(windows), _WINDOWS_PER_BLOCK):
            indices = order[start : start + _WINDOWS_PER_BLOCK]
            yield indices, windows.take(indices, axis=0)

    def _backward(self, block: np.ndarray, grads: Self) -> None:
        """Backpropagate one block and accumulate its gradient into ``grads``."""
        state = self._forward(block)
        classes, members = np.divmod(block[:, 0], self.shape.class_size)
        class_grad = _cross_entropy_gradient(state.class_odds, classes)
        member_grad = _cross_entropy_gradient(state.member_odds, members)

        hidden_grad = np.empty_like(state.hidden)
        for class_id, rows in state.class_rows:
            deltas = member_grad[rows]
            weight_grad = grads.to_member[class_id]
            weight_grad += state.hidden[rows].T.dot(deltas)
            deltas.dot(self.to_member[class_id].T, out=hidden_grad[rows])
        hidden_grad += _tiled_matmul(class_grad, self.to_class.T)
        hidden_grad /= np.square(state.damping)
        hidden_grad[:, -1] = 0
        for rows in _tile_slices(0, len(block)):
            grads.to_class += state.hidden[rows].T.dot(class_grad[rows])
            grads.to_hidden += state.inputs[rows].T.dot(hidden_grad[rows])

        context_ids = block[:, 1:].astype(np.intp).ravel()
        input_grad = _tiled_matmul(hidden_grad, self.to_hidden.T).reshape(
            len(context_ids), -1
        )
        for column, deltas in zip(grads.embeddings.T, input_grad.T, strict=True):
            np.add.at(column, context_ids, deltas)

    def _forward(self, block: np.ndarray) -> _ForwardPass:
        """Run the forward pass on windows sorted by class, so that each class needs few matmuls."""
        inputs = self.embeddings.take(block[:, 1:], axis=0).reshape(len(block), -1)
        hidden = _tiled_matmul(inputs, self.to_hidden)
        softsign_denom = np.abs(hidden)
        softsign_denom += 1
        hidden /= softsign_denom
        hidden[:, -1] = 1
        scaled_hidden = hidden * _BITS_PER_NAT

        classes = block[:, 0] // self.shape.class_size
        starts = (np.flatnonzero(classes[1:] != classes[:-1]) + 1).tolist()
        spans = pairwise([0, *starts, len(block)])
        class_rows = [
            (classes.item(start), rows)
            for start, end in spans
            for rows in _tile_slices(start, end)
        ]
        member_logits = np.empty((len(block), self.shape.class_size), np.float32)
        for class_id, rows in class_rows:
            scaled_hidden[rows].dot(self.to_member[class_id], out=member_logits[rows])
        member_exp_logits = _exp2_in_place(member_logits)
        class_exp_logits = _exp2_in_place(_tiled_matmul(scaled_hidden, self.to_class))
        return _ForwardPass(
            inputs,
            hidden,
            softsign_denom,
            class_exp_logits,
            member_exp_logits,
            class_rows,
        )


def _tile_slices(start: int, end: int) -> list[slice]:
    step = _WINDOWS_PER_TILE
    return [
        slice(offset, min(offset + step, end)) for offset in range(start, end, step)
    ]


def _tiled_matmul(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``values @ weights`` one tile at a time."""
    weights = np.ascontiguousarray(weights)
    result = np.empty((len(values), weights.shape[1]), np.float32)
    for rows in _tile_slices(0, len(values)):
        values[rows].dot(weights, out=result[rows])
    return result


def _exp2_in_place(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > _LOGIT_LIMIT:
        logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return np.exp2(logits, out=logits)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum rows with a matrix-vector product, several times faster than ``sum`` for short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _target_log_probs(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.log(
        exp_logits[np.arange(len(exp_logits)), targets] / _row_sums(exp_logits)
    )


def _cross_entropy_gradient(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Convert ``exp_logits`` in place to softmax probabilities minus the one-hot targets."""
    exp_logits *= (1 / _row_sums(exp_logits))[:, None]
    exp_logits[np.arange(len(exp_logits)), targets] -= 1
    return exp_logits
