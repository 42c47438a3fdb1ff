"""Subword tokenization for the language model, and count-based statistics computed before training."""

import base64
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from spatewatch.llm.batches import (
    ArrowLruCache,
    Pieces,
    from_byte_buffer,
    to_byte_buffer,
)

# Pre-tokenization pattern of the byte-level rank files, for words prefixed with a single space. Long runs
# are split into chunks, which keeps the cost linear without dropping characters.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}{1,64}| ?\p{N}{1,64}| ?[^ \p{L}\p{N}]{1,64}"""
)

_CACHE_BYTES = 8 * 1024 * 1024
_CLUSTERING_ITERATIONS = 10

# Number of most frequent symbols whose pairwise log probabilities are precomputed. Affects performance only.
_TABULATED_SYMBOLS = 2048


class SubwordTokenizer:
    """Tokenizer that lowercases ASCII letters, prefixes each word with one space, and appends ``end`` to each text."""

    def __init__(self, rank_file: str | Path):
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end = max(self._ranks.values()) + 1
        self.size = self.end + 1
        self.id_type = np.dtype(np.uint16 if self.size <= 2**16 else np.uint32)

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed as bytes."""
        words = Pieces.words(pc.ascii_lower(texts))
        itemsize = self.id_type.itemsize
        data, offsets = words.joined(self._encode_each(words.distinct))
        ids = np.insert(data.view(self.id_type), offsets[1:] // itemsize, self.end)
        return from_byte_buffer(ids, offsets + np.arange(len(offsets)) * itemsize).cast(
            pa.binary()
        )

    def _encode(self, words: list[str]) -> pa.Array:
        """Encode a batch of words in one call, then split the ids at each word's leading space."""
        encoding, is_word_start = self._encoding
        ids = encoding.encode_to_numpy(
            " ".join(["", *words]), disallowed_special=()
        ).astype(self.id_type)
        return from_byte_buffer(
            ids, np.append(np.flatnonzero(is_word_start[ids]), len(ids)) * ids.itemsize
        )

    @cached_property
    def _encode_each(self) -> ArrowLruCache:
        return ArrowLruCache(self._encode, _CACHE_BYTES)

    @cached_property
    def _encoding(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        is_word_start = np.zeros(self.size, bool)
        is_word_start[
            [rank for token, rank in self._ranks.items() if token.startswith(b" ")]
        ] = True
        encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        return encoding, is_word_start


def unpack_ids(packed: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all token ids and the offsets of each text within it."""
    data, offsets = to_byte_buffer(packed)
    return data.view(id_type), offsets // id_type.itemsize


@dataclass(frozen=True)
class PairCounts:
    """Sparse bigram counts. ``cells`` holds the sorted keys ``symbol * symbols + prev``, and ``uses`` their counts."""

    symbols: int
    cells: np.ndarray
    uses: np.ndarray

    @classmethod
    def summed(
        cls, prev: np.ndarray, symbol: np.ndarray, counts: np.ndarray, n_symbols: int
    ) -> "PairCounts":
        key_type = np.min_scalar_type(n_symbols**2)
        keys = symbol.astype(key_type) * n_symbols + prev.astype(key_type)
        order = keys.argsort()
        keys, is_first = keys[order], np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        return cls(
            n_symbols,
            keys[is_first],
            np.add.reduceat(counts[order], np.flatnonzero(is_first), dtype=np.float32),
        )

    def look_up(self, prev: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(prev), np.float32)
        if len(self.cells):
            keys = symbol.astype(self.cells.dtype) * self.symbols + prev.astype(
                self.cells.dtype
            )
            # Search in sorted order for better CPU cache locality.
            order = keys.argsort()
            keys = keys[order]
            positions = self.cells.searchsorted(keys).clip(max=len(self.cells) - 1)
            counts[order] = self.uses[positions] * (self.cells[positions] == keys)
        return counts

    def contexts(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the preceding symbols and their bigram counts for each symbol."""
        offsets = self.cells.searchsorted(
            np.arange(self.symbols + 1, dtype=self.cells.dtype) * self.symbols
        )
        prev = self.cells % self.symbols
        return [
            (prev[start:stop], self.uses[start:stop])
            for start, stop in pairwise(offsets)
        ]


class WithinClassLogProbs:
    """Smoothed log probability of a symbol given its class and the previous symbol, indexed by ``[prev, symbol]``."""

    def __init__(
        self,
        bigrams: PairCounts,
        backoff_weights: np.ndarray,
        prior: np.ndarray,
        class_ids: np.ndarray,
        totals: np.ndarray,
    ):
        self._pairs = bigrams
        self._novelty = backoff_weights
        self._prior = prior
        self._class_of = class_ids
        self._sums = totals
        top_symbols = np.arange(min(bigrams.symbols, _TABULATED_SYMBOLS))
        self._table = np.stack(
            [
                self._work_out(np.full_like(top_symbols, prev), top_symbols)
                for prev in top_symbols
            ]
        )

    def __getitem__(self, bigram: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        (prev, symbol), table_size = np.atleast_1d(*bigram), len(self._table)
        log_probs = self._table.take(prev * table_size + symbol, mode="clip")
        misses = np.flatnonzero((prev >= table_size) | (symbol >= table_size))
        log_probs[misses] = self._work_out(prev[misses], symbol[misses])
        return log_probs.reshape(np.shape(bigram[0]))

    def _work_out(self, prev: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        counts = (
            self._pairs.look_up(prev, symbol)
            + self._novelty[prev] * self._prior[symbol]
        )
        probs = np.divide(
            counts,
            self._sums[prev, self._class_of[symbol]],
            out=np.ones_like(counts),
            where=counts > 0,
        )
        return np.log(probs, out=probs)


@dataclass(frozen=True)
class DirectPath:
    """Class-based bigram model that factors the probability of a subword given the previous one into three terms.

    The direct path of a one-layer transformer, from embedding to output, learns only bigram probabilities
    (Elhage et al., 2021), so they are estimated from counts instead of trained. Each subword seen in training
    has its own *symbol*, unseen subwords share one, and symbols with similar left contexts form a class:

        P(subword | prev) = class_odds[prev, class] · exp(log_in_class[prev, symbol] + log_in_symbol[subword])
    """

    symbol_of: np.ndarray
    class_of: np.ndarray
    class_odds: np.ndarray
    log_in_class: WithinClassLogProbs
    log_in_symbol: np.ndarray

    @classmethod
    def from_counts(
        cls,
        subword_counts: np.ndarray,
        symbol_ids: np.ndarray,
        bigrams: PairCounts | np.ndarray,
        n_classes: int,
    ) -> "DirectPath":
        """Build the model from subword counts and sparse or dense symbol bigram counts, with Witten-Bell smoothing."""
        if isinstance(bigrams, np.ndarray):
            bigrams = PairCounts.summed(
                *bigrams.nonzero(), bigrams[bigrams != 0], len(bigrams)
            )
        smoothed_counts = subword_counts + (np.count_nonzero(subword_counts) + 1) / len(
            subword_counts
        )
        symbol_counts = np.bincount(symbol_ids, smoothed_counts, bigrams.symbols)
        contexts = bigrams.contexts()
        prior = symbol_counts / symbol_counts.sum()
        class_ids = _cluster(contexts, n_classes)
        backoff_weights = np.ones(bigrams.symbols, np.float32)
        totals = np.zeros((bigrams.symbols, n_classes))
        for class_id, (prev, counts) in zip(class_ids, contexts):
            backoff_weights[prev] += 1
            totals[prev, class_id] += counts
        totals = (
            totals + np.outer(backoff_weights, np.bincount(class_ids, prior, n_classes))
        ).astype(np.float32)
        log_in_class = WithinClassLogProbs(
            bigrams, backoff_weights, prior.astype(np.float32), class_ids, totals
        )
        log_in_symbol = np.log(smoothed_counts / symbol_counts[symbol_ids]).astype(
            np.float32
        )
        return cls(
            symbol_ids,
            class_ids,
            totals / totals.sum(axis=1, keepdims=True),
            log_in_class,
            log_in_symbol,
        )


def assign_symbols(counts: np.ndarray, n_symbols: int) -> np.ndarray:
    """Assign symbol ids by descending count. Unseen subwords and those too rare to fit share the last id."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    return (
        np.where(counts > 0, ranks, n_symbols).clip(max=n_symbols - 1).astype(np.int32)
    )


def _cluster(
    contexts: list[tuple[np.ndarray, np.ndarray]], n_classes: int
) -> np.ndarray:
    """Run weighted spherical k-means on square-rooted context distributions, seeded with the most frequent symbols."""
    totals = [counts.sum() for _, counts in contexts]
    vectors = [
        (prev, np.sqrt(counts / max(total, 1)))
        for (prev, counts), total in zip(contexts, totals)
    ]

    def reassign_classes(class_ids: np.ndarray) -> np.ndarray:
        centroids = np.zeros((len(vectors), n_classes), np.float32)
        for class_id, total, (prev, sqrt_probs) in zip(class_ids, totals, vectors):
            centroids[prev, class_id] += total * sqrt_probs
        centroids /= np.linalg.norm(centroids, axis=0).clip(min=1)
        return np.array(
            [
                (sqrt_probs @ centroids.take(prev, axis=0)).argmax()
                for prev, sqrt_probs in vectors
            ]
        )

    class_ids = reassign_classes(np.arange(n_classes))
    for _ in range(_CLUSTERING_ITERATIONS):
        class_ids = reassign_classes(class_ids)
    # Attention cannot distinguish symbols within a class, so move symbols into any empty classes.
    used_classes, first_members = np.unique(class_ids, return_index=True)
    empty_classes = np.setdiff1d(np.arange(n_classes), used_classes)
    movable = np.setdiff1d(np.arange(len(class_ids)), first_members)
    class_ids[movable[: len(empty_classes)]] = empty_classes[: len(movable)]
    return class_ids
