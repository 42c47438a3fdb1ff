"""Single-layer causal self-attention in NumPy, with backpropagation and an optimizer.

The network takes a window of symbols and predicts the class of the next symbol at each of the
window's last ``stride`` positions. Its logits are added to the log of a table of prior odds, so a
network with zero output weights predicts exactly that prior.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spatewatch.llm.batches import lengths_to_offsets, concat_ranges

# Exponents are clipped to this magnitude to avoid float32 overflow and underflow.
_MAX_EXPONENT = 30.0


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Windows advance by ``stride``, so each overlaps the previous one.

    If the vocabulary size ``symbols`` is omitted, training sets it so that every observed subword has its own symbol.
    """

    symbols: int | None = None
    classes: int = 32
    width: int = 16
    window: int = 32
    stride: int = 24

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window or min(self.classes, self.width) < 1:
            raise ValueError("Sizes must be positive, and the stride within the window")
        if self.symbols is not None and self.symbols < 3:
            raise ValueError("There must be at least 3 symbols")
        if self.width % 2:
            raise ValueError("The width must be even")

    @property
    def overlap(self) -> int:
        return self.window - self.stride

    @property
    def blank(self) -> int:
        """The padding symbol placed before and after a text. It is never predicted."""
        return self.symbols - 1

    @property
    def layout(self) -> list[tuple[int, ...]]:
        projection = (self.width, self.width)
        return [
            (self.symbols, self.width),
            projection,
            projection,
            projection,
            (self.window,),
            (self.width, self.classes),
        ]

    def windows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into rows of ``window + 1`` symbols, and return them with each text's row offsets.

        Every symbol falls in the last ``stride`` positions of exactly one row, where it is a prediction target.
        """
        lengths = np.diff(offsets)
        counts = -(-lengths // self.stride)
        text_starts = lengths_to_offsets(counts * self.stride + self.overlap + 1)
        padded = np.full(max(text_starts[-1], self.window + 1), self.blank, np.int32)
        padded[concat_ranges(text_starts[:-1] + self.overlap + 1, lengths)] = symbols
        window_starts = (
            np.repeat(text_starts[:-1], counts)
            + concat_ranges(np.zeros_like(counts), counts) * self.stride
        )
        return sliding_window_view(padded, self.window + 1)[
            window_starts
        ], lengths_to_offsets(counts)


class Weights(NamedTuple):
    """Views into a flat parameter array. ``distance`` is the relative position bias added to attention logits."""

    embedding: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    output: np.ndarray

    @classmethod
    def within(
        cls, flat: np.ndarray, config: NetworkConfig, embedding_rows: int | None = None
    ) -> "Weights":
        layout = [(embedding_rows or config.symbols, config.width), *config.layout[1:]]
        bounds = pairwise(accumulate(map(math.prod, layout), initial=0))
        return cls(
            *(
                flat[start:stop].reshape(shape)
                for (start, stop), shape in zip(bounds, layout)
            )
        )


def init_parameters(config: NetworkConfig, seed: int) -> np.ndarray:
    """Initialize random weights that bias attention toward nearby positions and leave the prior odds unchanged."""
    size = sum(map(math.prod, config.layout))
    parameters = (
        np.random.default_rng(seed)
        .normal(0, config.width**-0.5, size)
        .astype(np.float32)
    )
    weights = Weights.within(parameters, config)
    weights.distance[:] = -np.log1p(np.arange(config.window))
    weights.output[:] = 0
    return parameters


class _ForwardCache(NamedTuple):
    """Forward pass activations saved for the backward pass.

    ``attention`` and ``odds`` are unnormalized, because normalizing the downstream results is cheaper.
    """

    pairing: np.ndarray
    read: np.ndarray
    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    per_total: np.ndarray
    gathered: np.ndarray
    state: np.ndarray
    odds: np.ndarray


class Network:
    """Self-attention model that predicts the class of the next symbol.

    ``class_odds`` holds the prior odds of each class after each symbol. ``symbol_to_class`` maps symbols to classes.
    """

    def __init__(
        self,
        config: NetworkConfig,
        parameters: np.ndarray,
        class_odds: np.ndarray,
        symbol_to_class: np.ndarray,
    ):
        self.shape = config
        self.parameters = parameters
        self.weights = Weights.within(parameters, config)
        self._class_odds = class_odds
        self._class_of = symbol_to_class
        distances = np.arange(config.overlap, config.window)[:, None] - np.arange(
            config.window
        )
        self._is_visible = distances >= 0
        self._back = distances.clip(min=0)
        self._slot_of = np.empty(config.symbols, np.intp)

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the true class at each target position, or 0 for padding."""
        targets = windows[:, -self.shape.stride :].ravel()
        odds = self._forward(windows).odds
        probs = odds.take(self._true_classes(targets)) / _row_sums(odds)
        return np.log(np.where(targets == self.shape.blank, 1, probs)).reshape(
            len(windows), -1
        )

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the dense gradient of the total negative log-likelihood, in the same layout as the parameters."""
        flat_grad = np.zeros_like(self.parameters)
        _put_rows(flat_grad, self.shape, *self.sparse_gradient(windows))
        return flat_grad

    def sparse_gradient(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct input symbols and the gradient, omitting the embedding rows of all other symbols."""
        config = self.shape
        weights = self.weights
        cache = self._forward(windows)
        (rows, inverse), targets = (
            self._distinct(windows[:, :-1]),
            windows[:, -config.stride :].ravel(),
        )
        flat_grad = np.zeros(
            self.parameters.size - (config.symbols - len(rows)) * config.width,
            self.parameters.dtype,
        )
        grads = Weights.within(flat_grad, config, len(rows))
        query_shape = cache.queries.shape

        d_logits = cache.odds
        loss_mask = (targets != config.blank).astype(cache.odds.dtype)
        d_logits *= (loss_mask / _row_sums(d_logits))[:, None]
        d_logits.reshape(-1)[self._true_classes(targets)] -= loss_mask
        grads.output[:] = cache.state.T @ d_logits
        d_state = d_logits @ weights.output.T.copy()
        grads.value[:] = cache.gathered.T @ d_state
        d_context = d_state @ weights.value.T.copy()
        d_context *= cache.per_total

        d_scores = d_context.reshape(query_shape) @ cache.keys
        d_scores -= _row_sums(d_context * cache.gathered).reshape(*query_shape[:2], 1)
        d_scores *= cache.attention
        grads.distance[:] = np.bincount(
            self._back.ravel(), d_scores.sum(axis=0).ravel(), config.window
        )
        d_queries = (d_scores @ cache.read).reshape(-1, config.width)
        d_query_key = cache.own.T @ d_queries * config.width**-0.5
        grads.query[:], grads.key[:] = (
            d_query_key @ weights.key,
            d_query_key.T @ weights.query,
        )

        d_state += d_queries @ cache.pairing.T.copy()
        d_inputs = np.matmul(
            cache.attention.transpose(0, 2, 1),
            d_context.reshape(query_shape),
            out=cache.read,
        )
        d_inputs += d_scores.transpose(0, 2, 1) @ cache.queries
        d_inputs[:, config.overlap :] += d_state.reshape(query_shape)
        scatter_indices = (
            np.arange(grads.embedding.size // 2)
            .reshape(len(rows), -1)
            .take(inverse, axis=0)
        )
        np.add.at(
            _as_complex_view(grads.embedding),
            scatter_indices.ravel(),
            _as_complex_view(d_inputs),
        )
        return rows, flat_grad

    def _distinct(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols and inverse indices, like ``np.unique`` but without the cost of sorting."""
        symbols, positions = symbols.astype(np.intp).ravel(), np.arange(symbols.size)
        self._slot_of[symbols] = positions
        distinct = symbols.compress(self._slot_of.take(symbols) == positions)
        self._slot_of[distinct] = positions[: len(distinct)]
        return distinct, self._slot_of.take(symbols)

    def _forward(self, windows: np.ndarray) -> _ForwardCache:
        config, weights = self.shape, self.weights
        query_ids = windows[:, config.overlap : -1].ravel().astype(np.intp)
        inputs = weights.embedding.take(windows[:, :-1], axis=0)
        query_inputs = weights.embedding.take(query_ids, axis=0)
        # Fuse the query and key projections into one matrix to avoid projecting the keys.
        query_key = weights.query @ weights.key.T * config.width**-0.5
        keys = inputs.transpose(0, 2, 1).copy()
        queries = (query_inputs @ query_key).reshape(
            len(windows), config.stride, config.width
        )
        attention = _softmax_numerators(
            queries @ keys, np.exp(weights.distance)[self._back] * self._is_visible
        )
        normalizer = (1 / _row_sums(attention))[:, None]
        context = (attention @ inputs).reshape(-1, config.width)
        context *= normalizer
        state = context @ weights.value
        state += query_inputs
        odds = _softmax_numerators(
            state @ weights.output, self._class_odds.take(query_ids, axis=0)
        )
        return _ForwardCache(
            query_key,
            inputs,
            keys,
            query_inputs,
            queries,
            attention,
            normalizer,
            context,
            state,
            odds,
        )

    def _true_classes(self, targets: np.ndarray) -> np.ndarray:
        """Return the flat index of each target's class in a (positions, classes) array."""
        return np.arange(targets.size) * self.shape.classes + self._class_of.take(
            targets
        )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place.

    Each step skips unused embedding rows, so its cost does not grow with the vocabulary size.
    """

    def __init__(
        self, config: NetworkConfig, parameters: np.ndarray, learning_rate: float
    ):
        self._shape = config
        self._rate = learning_rate
        self._steps = 0
        self._state = parameters, np.zeros_like(parameters), np.zeros_like(parameters)

    def step(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Apply a sparse update, overwriting ``gradient``. Moments are stored as decayed sums and scaled on use."""
        self._steps += 1
        parameters, first_moment, second_moment = subsets = [
            _take_rows(flat, self._shape, rows) for flat in self._state
        ]
        # The epsilon keeps the moments of unused weights from decaying into slow subnormal numbers.
        gradient += 1e-12
        first_moment *= 0.9
        first_moment += gradient
        second_moment *= 0.99
        second_moment += np.square(gradient, out=gradient)
        denominator = np.sqrt(second_moment, out=gradient)
        denominator += 1e-3
        update = np.divide(first_moment, denominator, out=gradient)
        update *= self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        parameters -= update
        for flat, subset in zip(self._state, subsets):
            _put_rows(flat, self._shape, rows, subset)


def _take_rows(flat: np.ndarray, config: NetworkConfig, rows: np.ndarray) -> np.ndarray:
    """Copy an array in the parameter layout, keeping only the given ``rows`` of its embedding matrix."""
    end = config.symbols * config.width
    return np.concatenate(
        [flat[:end].reshape(-1, config.width).take(rows, axis=0).ravel(), flat[end:]]
    )


def _put_rows(
    flat: np.ndarray, config: NetworkConfig, rows: np.ndarray, subset: np.ndarray
) -> None:
    """Write back a ``subset`` from ``_take_rows``. Copying each row as one item is faster than element by element."""
    end = config.symbols * config.width
    split = len(rows) * config.width
    row_dtype = f"V{config.width * flat.itemsize}"
    flat[:end].view(row_dtype).put(rows, subset[:split].view(row_dtype))
    flat[end:] = subset[split:]


def _softmax_numerators(logits: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Overwrite ``logits`` with the softmax numerators of ``logits + log(factors)``. A zero factor masks its entry."""
    np.exp(logits.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=logits), out=logits)
    logits *= factors
    return logits


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Compute ``values.sum(axis=-1).ravel()`` as a matrix product, which is several times faster for short rows."""
    length = values.shape[-1]
    return values.reshape(-1, length) @ np.ones(length, values.dtype)


def _as_complex_view(values: np.ndarray) -> np.ndarray:
    """Return a flat view of float pairs as complex numbers, which halves the operations in a scatter-add."""
    return values.reshape(-1).view(np.result_type(values.dtype, np.complex64))
