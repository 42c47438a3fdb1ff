"""Join helpers that handle unexpectedly large inputs and skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from spatewatch.operators.spreading import (
    rows_per_task,
    repartition_by_range_to_fit,
    estimate_table_bytes,
    deduplicate_skewed_rows,
)
from spatewatch.workspace import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.spatewatch.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024


def estimated_bytes_agg(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of ``df`` in bytes."""
    variable_sizes = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
        or not isinstance(field.dataType, AtomicType)
    ]
    fixed_size = f"{8 + 8 * len(df.columns)}L"
    return expr(f"coalesce(sum({' + '.join([fixed_size, *variable_sizes])}), 0)")


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``size_bytes`` (by default, the size of its files) is within the limit.

    A larger table, or one of unknown size, falls back to a shuffle join, where adaptive query
    execution splits skewed partitions.
    """
    return (
        broadcast(df)
        if fits_broadcast(
            df, estimate_table_bytes(df) if size_bytes is None else size_bytes
        )
        else df
    )


def materialize_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a derived table and add a broadcast hint if its measured size is within the limit.

    Adaptive query execution would make the same choice, but only after shuffling the other side of the join.
    """
    materialized, stats = materialize_with_metrics(df, size=estimated_bytes_agg(df))
    return broadcast_if_small(materialized, stats["size"])


def compute_per_key_and_join(
    df: DataFrame,
    keys: Sequence[str],
    compute_fn: Callable[[DataFrame], DataFrame],
    row_key: str,
    how: str = "left",
) -> DataFrame:
    """Apply ``compute_fn`` to the distinct values of ``keys`` and join the results back to ``df``.

    Small results are broadcast. Otherwise, each key that exceeds the per-task row limit is salted
    by ``row_key`` into as many buckets as it needs, and only the results for those keys are replicated.
    """
    key_counts, key_stats = materialize_with_metrics(
        df.groupBy(*keys).count(), total=F.sum("count"), most=F.max("count")
    )
    lazy_results = compute_fn(key_counts.drop("count"))
    results, result_stats = materialize_with_metrics(
        lazy_results, size=estimated_bytes_agg(lazy_results)
    )
    rows_per_bucket = rows_per_task(df.sparkSession, key_stats["total"] or 0)
    if (
        fits_broadcast(results, result_stats["size"])
        or (key_stats["most"] or 0) <= rows_per_bucket
    ):
        return df.join(
            broadcast_if_small(results, result_stats["size"]), list(keys), how
        )

    hot_key_counts = key_counts.filter(col("count") > rows_per_bucket)
    hot_keys = materialize_and_broadcast_if_small(
        hot_key_counts.select(
            *keys, ceil(col("count") / rows_per_bucket).alias("lanes")
        )
    )
    num_buckets = coalesce("lanes", lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys, list(keys), "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )

    salted = with_salt(df, pmod(xxhash64(row_key), num_buckets))
    replicated = with_salt(results, explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "lane"], how).drop("lane")


def unseen_rows(
    incoming: DataFrame, max_incoming_rows: int, existing: DataFrame
) -> DataFrame:
    """Return the distinct rows of ``incoming`` that are not in ``existing``, using null-safe equality.

    ``max_incoming_rows`` is an upper bound on the incoming row count. For small batches, row hashes
    are broadcast to filter out nearly all existing rows before the shuffle. Both sides are
    range-partitioned and sorted by their date and timestamp columns, so the result can be written by
    day without repartitioning. Rows with the same timestamp are split by hash across tasks to avoid skew.
    """
    columns = incoming.columns
    row_hash = xxhash64(*columns)
    if fits_broadcast(incoming, 64 * max_incoming_rows):
        incoming_hashes = broadcast(incoming.select(row_hash.alias("fingerprint")))
        candidates = existing.withColumn("fingerprint", row_hash).join(
            incoming_hashes, "fingerprint", "left_semi"
        )
        # Materialize so the sampling pass for range partitioning does not rescan all existing rows.
        existing, stats = materialize_with_metrics(
            candidates.select(*columns), rows=count("*")
        )
        existing_count = stats["rows"]
    else:
        incoming = deduplicate_skewed_rows(incoming, max_incoming_rows)
        existing_count = existing.count()
    combined = incoming.withColumn("is_known", lit(False)).union(
        existing.select(*columns, lit(True))
    )
    range_keys = [
        *_get_columns_of_type(incoming, "date"),
        *_get_columns_of_type(incoming, "timestamp_ntz"),
        row_hash,
    ]
    dedup_window = Window.partitionBy(*range_keys, *columns).orderBy(desc("is_known"))
    numbered = repartition_by_range_to_fit(
        combined, max_incoming_rows + existing_count, range_keys
    ).withColumn("copy", row_number().over(dedup_window))
    new_rows = numbered.filter("copy = 1 AND NOT is_known").select(*columns)
    # Adding zero normalizes -0.0 to 0.0, so the result does not depend on which duplicate is kept.
    return new_rows.withColumns(
        {name: col(name) + 0.0 for name in _get_columns_of_type(new_rows, "double")}
    )


def fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit of the DataFrame's Spark session."""
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _get_columns_of_type(df: DataFrame, dtype: str) -> list[str]:
    return [name for name, column_dtype in df.dtypes if column_dtype == dtype]
