"""Word-level unigram model with add-one smoothing, used as the baseline for evaluating learned models.

Each text is tokenized into ASCII-lowercased words plus one end-of-text token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    when,
)

from spatewatch.llm.batches import (
    Batches,
    Pieces,
    iter_column_slices,
    apply_to_texts,
    lengths_to_offsets,
    map_batches,
)
from spatewatch.llm.columns import text_or_empty
from spatewatch.llm.tables import store

DEFAULT_COMMON_BYTES = 8 * 1024 * 1024

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_BYTES_PER_ENTRY = 12
_SLICES_PER_AGGREGATION = 16

# Per-task size limit for a shuffle hash join on rare words. Above it, Spark uses a sort-merge join, which can spill.
_HASHED_BYTES_PER_TASK = 16 * 1024 * 1024


@dataclass(frozen=True)
class WordCounts:
    """Frequency (``uses``) of each ``word``. ``common`` is small enough to broadcast; ``rare`` stays distributed."""

    common: pa.Table
    rare: DataFrame
    tokens: int
    distinct: int
    ends: int


def count_words(
    docs: DataFrame, text_col: str = "text", common_bytes: int = DEFAULT_COMMON_BYTES
) -> WordCounts:
    """Compute exact token counts and collect the most frequent words, up to ``common_bytes``, to the driver."""
    texts = docs.select(make_valid_utf8(text_or_empty(text_col)).alias("text"))
    partial_counts = map_batches(texts, _count_in_batches, "word string, uses long")
    counts = store(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts"
    )

    freq_bucket = floor(log2("uses"))
    bucket_stats = counts.groupBy(freq_bucket.alias("octave")).agg(
        F.sum(octet_length("word") + _BYTES_PER_ENTRY).alias("size"),
        F.sum("uses").alias("tokens"),
        count("*").alias("distinct"),
        F.sum(when(col("word") == _END_TOKEN, col("uses")).otherwise(0)).alias("ends"),
    )
    buckets = sorted(bucket_stats.collect(), reverse=True)
    common_buckets = [
        row.octave
        for row, size in zip(buckets, accumulate(row.size for row in buckets))
        if size <= common_bytes
    ]
    is_common = freq_bucket >= min(common_buckets, default=64)
    totals = (
        sum(row[name] for row in buckets) for name in ("tokens", "distinct", "ends")
    )
    rare_df = counts.filter(~is_common)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if sum(row.size for row in buckets) <= num_partitions * _HASHED_BYTES_PER_TASK:
        rare_df = rare_df.hint("shuffle_hash")
    return WordCounts(counts.filter(is_common).toArrow(), rare_df, *totals)


def look_up_common_words(text_col: Column | str, counts: WordCounts) -> Column:
    """Score a text's common words and return the unmatched words in ``rest``. Null text is treated as empty."""
    common_broadcast = counts.rare.sparkSession.sparkContext.broadcast(counts.common)
    schema = "words long, known long, log_uses double, rest array<struct<word: string, times: long>>"
    return apply_to_texts(
        lambda texts: _look_up(texts, common_broadcast.value), text_col, schema
    )


def unigram_scores(lookup_results: DataFrame, counts: WordCounts) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per text, keyed by its unique ``number``.

    The score is the sum of log10((uses + 1) / (tokens + distinct + 1)) over a text's tokens.
    ``lookup_results`` must hold the output of ``look_up_common_words`` in ``found``. Only the
    remaining words are joined, which avoids skew from frequent join keys.
    """
    rare_matches = lookup_results.select("number", inline("found.rest")).join(
        counts.rare, "word"
    )
    partial_scores = lookup_results.select(
        "number", "found.words", "found.known", "found.log_uses"
    ).union(rare_matches.selectExpr("number", "0", "times", "times * log10(uses + 1)"))
    n_tokens = F.sum("words") + 1
    log_count_sum = F.sum("log_uses") + math.log10(counts.ends + 1)
    return partial_scores.groupBy("number").agg(
        n_tokens.alias("n_tokens"),
        (F.sum("known") + int(counts.ends > 0)).alias("n_known"),
        lit(counts.tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum - n_tokens * math.log10(counts.tokens + counts.distinct + 1)
        ).alias("base_score"),
    )


def _count_in_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for slices in batched(iter_column_slices(batches, "text"), _SLICES_PER_AGGREGATION):
        partial_counts = [
            pa.table(
                {
                    "word": pa.array([_END_TOKEN], slices[0].type),
                    "uses": [sum(map(len, slices))],
                }
            )
        ]
        for words in (Pieces.words(pc.ascii_lower(texts)) for texts in slices):
            partial_counts.append(
                pa.table({"word": words.distinct, "uses": np.bincount(words.codes)})
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        yield from totals.rename_columns({"uses_sum": "uses"}).to_batches()


def _look_up(texts: pa.Array, common_counts: pa.Table) -> pa.Array:
    words = Pieces.words(pc.ascii_lower(texts))
    indices = (
        pc.index_in(common_counts["word"], words.distinct)
        .fill_null(len(words.distinct))
        .to_numpy()
    )
    freqs = np.zeros(len(words.distinct) + 1, np.int64)
    freqs[indices] = common_counts["uses"].to_numpy()

    is_unmatched = freqs[words.codes] == 0
    keys, occurrences = np.unique(
        words.owners[is_unmatched] * len(freqs) + words.codes[is_unmatched],
        return_counts=True,
    )
    text_indices, codes = np.divmod(keys, len(freqs))
    unmatched_words = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))).astype(
            np.int32
        ),
        pa.StructArray.from_arrays(
            [words.distinct.take(codes), occurrences], ["word", "times"]
        ),
    )
    arrays = [
        words.counts,
        words.total(freqs > 0),
        words.total(np.log10(freqs + 1)),
        unmatched_words,
    ]
    return pa.StructArray.from_arrays(arrays, ["words", "known", "log_uses", "rest"])
