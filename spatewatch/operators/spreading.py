"""Repartitioning and skew handling for cases where partitioning by input size alone would overload a task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, when, xxhash64

from spatewatch.workspace import materialize_with_metrics

ROWS_PER_TASK_SETTING = "spark.spatewatch.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000

_MIN_ROWS_PER_TASK = 10_000
_MIN_ROWS_PER_FILE = 100_000

# A task can sort this many readings in memory.
_MAX_IN_MEMORY_ROWS_PER_TASK = 500_000

_ROWS_PER_BUCKET = 5_000
_SKEWED_BUCKET_ROWS = 10 * _ROWS_PER_BUCKET

_ROWS_PER_PROBE = 100
_MAX_HOT_KEYS = 1_000

# Pre-filtering shuffles all rows once to save unique rows two shuffles, so well over half must be unique.
_MAX_DUPLICATE_FRACTION = 1 / 3

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def estimate_table_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a table's files, which is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per task for a single key: a quarter of the average partition size, within limits."""
    target_rows = max(
        total_rows // (4 * _get_shuffle_partitions(spark)), _MIN_ROWS_PER_TASK
    )
    return min(
        target_rows,
        int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))),
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a small but compute-heavy input with an explicit partition count, so AQE does not coalesce it."""
    return df.repartition(_get_shuffle_partitions(df.sparkSession), *keys)


def repartition_by_range_to_fit(
    df: DataFrame, max_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Range-partition an input of up to ``max_rows`` rows by ``keys`` so each partition can be sorted in memory.

    Small inputs get few partitions, since each task may go on to write its own files.
    """
    min_partitions = math.ceil(max_rows / _MAX_IN_MEMORY_ROWS_PER_TASK)
    target_partitions = min(
        math.ceil(max_rows / _MIN_ROWS_PER_FILE),
        _get_shuffle_partitions(df.sparkSession),
    )
    return df.repartitionByRange(max(min_partitions, target_partitions, 1), *keys)


def deduplicate_skewed_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Deduplicate heavily repeated rows in an input of up to ``max_rows`` rows, so they do not skew later shuffles.

    Such rows produce oversized hash buckets. Only those buckets are deduplicated, which takes little memory.
    """
    bucket = pmod(xxhash64(*df.columns), lit(max_rows // _ROWS_PER_BUCKET + 1))
    skewed_buckets = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .filter(col("count") > _SKEWED_BUCKET_ROWS)
        .collect()
    )
    if not skewed_buckets:
        return df
    is_skewed = bucket.isin([row.bucket for row in skewed_buckets])
    return df.filter(~is_skewed).union(df.filter(is_skewed).distinct())


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], row_key: str
) -> DataFrame:
    """Return all rows with duplicate ``keys``, possibly including false positives.

    One shuffle co-locates rows by key hash, and rows with a unique hash are dropped. Rows with a
    hot key are always kept, so they are partitioned by ``row_key`` instead to avoid skew.
    If duplicates are so common that little would be dropped, ``df`` is returned without a shuffle.
    """
    key_hash = xxhash64(*keys)
    duplicate_fraction, hot_key_hashes = _estimate_duplicate_stats(
        df, key_hash, row_key
    )
    if duplicate_fraction > _MAX_DUPLICATE_FRACTION:
        return df
    is_hot_key = key_hash.isin(hot_key_hashes)
    partition_key = when(is_hot_key, xxhash64(row_key)).otherwise(key_hash)
    # Repartition explicitly: the window's own shuffle would also carry the hash, which does not compress.
    counted_df = df.repartition(partition_key).withColumn(
        "met", F.count("*").over(Window.partitionBy(partition_key))
    )
    return counted_df.filter(is_hot_key | (col("met") > 1)).drop("met")


def repartition_if_small(files_df: DataFrame) -> DataFrame:
    """Repartition a table of text files only if it is too small to give every core an input split."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(num_cores, "path")
        if estimate_table_bytes(files_df) < num_cores * _MIN_SPLIT_BYTES
        else files_df
    )


def _estimate_duplicate_stats(
    df: DataFrame, key: Column, row_key: str
) -> tuple[float, list]:
    """Return an upper estimate of the fraction of rows with a duplicate ``key``, and the hot keys that would fill a task.

    Unlike ``sample``, a filter on ``row_key`` is pushed down to the scan, so unsampled rows are not parsed.
    """
    sample_df = df.filter(pmod(xxhash64(row_key), lit(_ROWS_PER_PROBE)) == 0)
    count = col("count")
    # Both rows of a duplicate pair are rarely sampled, so a key seen twice is weighted up to cover those seen once.
    weighted_duplicates = when(count > 1, greatest(count, lit(2 * _ROWS_PER_PROBE)))
    counts_df, metrics = materialize_with_metrics(
        sample_df.groupBy(key.alias("value")).count(),
        share=F.sum(weighted_duplicates) / F.sum(count),
    )
    hot_keys_df = counts_df.filter(
        count * _ROWS_PER_PROBE >= _MIN_ROWS_PER_TASK
    ).orderBy(count.desc())
    return metrics["share"] or 0.0, [
        row.value for row in hot_keys_df.limit(_MAX_HOT_KEYS).collect()
    ]


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
