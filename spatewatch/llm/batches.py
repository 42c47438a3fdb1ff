"""Helpers for running NumPy and Arrow code on record batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from spatewatch.llm.columns import text_or_empty

# Target amount of text that a task processes at a time. A longer text is never split across slices.
SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_CACHE_CHUNKS = 16

Batches = Iterable[pa.RecordBatch]


def apply_to_arrays(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to each batch of a column as an Arrow UDF.

    The UDF is marked nondeterministic only to keep Catalyst from duplicating it in a downstream filter.
    """
    _prepare_session()

    def process_batch(batch: pa.Array) -> pa.Array:
        return func(batch)

    return arrow_udf(process_batch, return_type).asNondeterministic()(column)


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to slices of whole texts, with nulls replaced by empty strings and invalid UTF-8 repaired."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_slices(texts)])

    return apply_to_arrays(
        process_slices, make_valid_utf8(text_or_empty(text)), return_type
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _prepare_session()
    return rows.mapInArrow(func, schema)


def map_groups(
    grouped: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must bound the group size."""
    _prepare_session()

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return grouped.applyInArrow(process_group, schema)


def map_cogroups(
    cogrouped: PandasCogroupedOps,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    _prepare_session()
    return cogrouped.applyInArrow(func, schema)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or binary array into consecutive slices of about ``SLICE_BYTES``, keeping each value whole."""
    starts = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1), len(values)]
    return (values[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def iter_column_slices(batches: Batches, column: str) -> Iterator[pa.Array]:
    return (chunk for batch in batches for chunk in iter_slices(batch[column]))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer of a string or binary array, and the offsets of its values."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_list(strings: pa.Array) -> list[str]:
    """Convert a string array to a list, several times faster than ``strings.to_pylist()``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(
        len(is_nonempty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded text pieces.

    Text ``i`` consists of ``distinct[code]`` for each code in ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> "Pieces":
        """Dictionary-encode the pieces, dropping empty ones."""
        is_empty = pc.binary_length(pieces).to_numpy() == 0
        encoded = (
            pieces.filter(~is_empty) if is_empty.any() else pieces
        ).dictionary_encode()
        num_dropped_before = np.searchsorted(np.flatnonzero(is_empty), offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets - num_dropped_before
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Pieces":
        return cls.of(
            lists.flatten(), lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        )

    @classmethod
    def words(cls, texts: pa.Array) -> "Pieces":
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each piece belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per distinct piece, over the pieces of each text."""
        return segment_sums(values[self.codes], self.bounds)

    def joined(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate ``values``, one per distinct piece, in order for each text, in ``to_byte_buffer`` format."""
        data, offsets = to_byte_buffer(values.take(self.codes))
        return data, offsets[self.bounds]


class ArrowLruCache:
    """LRU cache for a batch function of distinct strings, limited to ``max_bytes``.

    Arrow arrays store a word and its result in a tenth of the memory that a dict would use.
    """

    def __init__(self, func: Callable[[list[str]], pa.Array], max_bytes: int):
        self._function, self._most_bytes = func, max_bytes
        self._known = pa.table({"key": pa.array([], pa.string()), "result": func([])})

    def __call__(self, keys: pa.Array) -> pa.Array:
        keys = keys.cast(pa.string())
        positions = pc.index_in(self._known["key"], keys).combine_chunks()
        hit_indices = positions.drop_null().to_numpy()
        is_miss = np.ones(len(keys), bool)
        is_miss[hit_indices] = False
        cached_results = self._known["result"].filter(positions.is_valid()).chunks
        results = pa.concat_arrays(
            [*cached_results, self._function(to_string_list(keys.filter(is_miss)))]
        )
        results = results.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

        self._known = self._known.filter(positions.is_null())
        if self._known["key"].num_chunks > _MAX_CACHE_CHUNKS:
            self._known = self._known.combine_chunks()
        self._known = pa.concat_tables(
            [pa.table({"key": keys, "result": results}), self._known]
        )
        while self._known.nbytes > self._most_bytes and len(self._known):
            self._known = self._known[: len(self._known) * 15 // 16]
        # Arrow's allocator would otherwise retain several stale copies, even while the worker is idle.
        pa.default_memory_pool().release_unused()
        return results


def _prepare_session() -> None:
    """Cap Arrow batches at ``SLICE_BYTES`` unless already configured, and add this package to local workers' path.

    Spark's default 64 MB batches, and results several times as large, would be allocated outside the executor heap.
    On a cluster the package is installed or shipped with ``--py-files``; local workers do not inherit ``sys.path``.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, project_root])
