"""Exact similarity checks for shingle sequences.

Two sequences are aligned with the fewest insertions and deletions. Their *similarity* is the fraction of
matches in that alignment. It equals their Jaccard similarity when the shared shingles are in the same
order, and is lower when passages have been reordered.
"""

import numpy as np

from spatewatch.llm.sketches import hash_with_occurrence_index

_MIN_BAND_WIDTH = 32
_SHINGLE_BATCH_SIZE = 4096


def min_required_matches(
    total_length: np.ndarray | int, threshold: float
) -> np.ndarray:
    """Return the minimum match count for two sequences of this combined length to reach ``threshold``."""
    return np.ceil(total_length * threshold / (1 + threshold) - 1e-9).astype(np.int64)


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the similarity reaches ``threshold``, widening the alignment band only as needed."""
    required = int(min_required_matches(len(left) + len(right), threshold))
    if min(len(left), len(right)) < required:
        return False
    left, right = left[_is_in(left, right)], right[_is_in(right, left)]
    for step in (1, -1):
        common = _common_prefix_length(left[::step], right[::step])
        left = left[::step][common:][::step]
        right = right[::step][common:][::step]
        required = required - common
    if required <= 0:
        return True
    max_band_width = min(len(left), len(right)) - required
    band_width = _MIN_BAND_WIDTH
    while max_band_width >= 0:
        if (
            count_banded_matches(left, right, min(band_width, max_band_width), required)
            >= required
        ):
            return True
        if band_width >= max_band_width:
            break
        band_width *= 8
    return False


def count_banded_matches(
    left: np.ndarray, right: np.ndarray, band_width: int, min_matches: int = 0
) -> int:
    """Count the matches in the best alignment within ``band_width`` diagonals of those between its endpoints.

    The result is optimal if at most ``band_width`` items of the shorter sequence are left unmatched.
    The search exits early with a lower count once ``min_matches`` is unreachable.
    """
    shorter, longer = sorted((left, right), key=len)
    scores = np.zeros(len(longer) + 1, np.int32)
    for row, item in enumerate(shorter):
        start = max(row - band_width, 0)
        stop = min(row + 1 + band_width + len(longer) - len(shorter), len(longer))
        candidates = np.maximum(
            scores[start + 1 : stop + 1],
            scores[start:stop] + (longer[start:stop] == item),
        )
        np.maximum.accumulate(candidates, out=scores[start + 1 : stop + 1])
        if scores[stop] + len(shorter) - row <= min_matches:
            break
    return int(scores.max())


def could_be_similar(
    shingles: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a pairwise mask of the sequences that share enough shingles to be similar, ignoring order."""
    lengths = np.diff(offsets)
    hashes = hash_with_occurrence_index(shingles, offsets)
    order = np.argsort(hashes)
    is_first = np.concatenate([[True], np.diff(hashes[order]) != 0, [True]])
    is_shared = ~(is_first[:-1] & is_first[1:])
    rows = np.repeat(np.arange(len(lengths)), lengths)[order[is_shared]]
    columns = np.cumsum(is_first[:-1][is_shared]) - 1
    shared_counts = np.zeros((len(lengths), len(lengths)))
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(lengths), min(_SHINGLE_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts >= min_required_matches(lengths[:, None] + lengths, threshold)


def _is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:length] != right[:length], True)))
