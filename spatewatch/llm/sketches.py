"""Order MinHash sketches of texts (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

The functions are vectorized over a batch of texts: text ``i`` maps to ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from spatewatch.llm.batches import Pieces, lengths_to_offsets, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_RANK_MASK = ~_POSITION_MASK


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle of ``shingle_size`` lowercased words, in text order. Shorter texts produce one shingle."""
    words = Pieces.words(texts)
    word_bytes = (
        pc.utf8_lower(words.distinct)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    padded_counts = words.counts.clip(min=shingle_size)
    *starts, total_length = lengths_to_offsets(padded_counts)
    padded_hashes = np.zeros(total_length, np.uint64)
    padded_hashes[concat_ranges(np.array(starts), words.counts)] = word_hashes[
        words.codes
    ]
    window_hashes = np.zeros(total_length - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        window_hashes = (
            window_hashes * _HASH_MULTIPLIER + padded_hashes[i : i + len(window_hashes)]
        )
    shingle_counts = padded_counts - shingle_size + 1
    return _mix64(
        window_hashes[concat_ranges(np.array(starts), shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def hash_with_occurrence_index(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeats within a text get distinct hashes."""
    keys = shingles + np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64) * _HASH_MULTIPLIER,
        np.diff(offsets),
    )
    order = np.argsort(keys, kind="stable")
    ranks = np.arange(len(keys), dtype=np.uint64)
    is_first = np.concatenate([[True], np.diff(keys[order]) != 0])
    occurrence_index = np.empty_like(keys)
    occurrence_index[order] = ranks - np.maximum.accumulate(ranks * is_first)
    return _mix64(shingles + occurrence_index * _HASH_MULTIPLIER)


def order_minhash(
    shingles: np.ndarray, offsets: np.ndarray, n_signatures: int, n_samples: int
) -> np.ndarray:
    """Compute a row of ``n_signatures`` Order MinHash signatures for each text.

    Each signature ranks the occurrence-indexed shingles with its own hash function, selects the lowest
    ``n_samples`` and hashes them in text order. Two texts share a signature only if both the
    selected shingles and their order match.
    """
    hashes = hash_with_occurrence_index(shingles, offsets)
    positions = np.arange(len(shingles), dtype=np.uint64)
    sketch = np.empty((len(offsets) - 1, n_signatures), np.uint64)
    for i, multiplier in enumerate(
        _mix64(np.arange(1, n_signatures + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        rank_keys = hashes * multiplier & _RANK_MASK | positions
        sampled_positions = []
        for _ in range(n_samples):
            sampled_positions.append(
                np.minimum.reduceat(rank_keys, offsets[:-1]) & _POSITION_MASK
            )
            rank_keys[sampled_positions[-1]] |= _RANK_MASK
        signature = np.full(len(sketch), multiplier)
        for position in np.sort(sampled_positions, axis=0):
            signature = _mix64(signature + shingles[position])
        sketch[:, i] = signature
    return sketch.view(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
