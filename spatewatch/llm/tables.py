"""Helpers for intermediate tables and skew-safe joins of group-level results back to their rows."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from spatewatch.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    estimated_bytes_agg,
)
from spatewatch.operators.spreading import rows_per_task, estimate_table_bytes
from spatewatch.workspace import materialize_with_metrics, make_temp_path

MAX_SALTED_KEYS = 50_000

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back.

    Unlike a checkpoint, this enables column pruning in later passes and gives the optimizer the actual
    size instead of an estimate that every join would inflate further.
    """
    path = make_temp_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Repartition a stored table that is too small to give every core an input split; larger tables are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_table_bytes(df)
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions, id_col)
        if n_partitions > 1 and size_bytes < n_cores * _MIN_SPLIT_BYTES
        else df
    )


@dataclass(frozen=True)
class Groups:
    """A materialized ``table`` with one row per group and a ``members`` count, plus its metrics in ``facts``."""

    table: DataFrame
    facts: dict[str, int]

    @classmethod
    def measured(cls, groups: DataFrame, **extra_metrics: Column) -> "Groups":
        """Materialize ``groups`` and collect its metrics.

        These are ``size`` (estimated bytes), ``rows`` (total members), ``most`` (largest group size)
        and any ``extra_metrics``.
        """
        aggs = {
            "size": estimated_bytes_agg(groups),
            "rows": F.sum("members"),
            "most": F.max("members"),
            **extra_metrics,
        }
        table, metrics = materialize_with_metrics(groups, **aggs)
        return cls(table, {name: value or 0 for name, value in metrics.items()})

    def join(self, df: DataFrame, join_key: str, how: str = "left") -> DataFrame:
        """Join the group columns onto each row of ``df``.

        The group table is broadcast if it is small enough. Otherwise, keys with too many rows for one task
        are salted, with buckets sized so that at most ``MAX_SALTED_KEYS`` keys need salting.
        """
        if fits_broadcast(self.table, self.facts["size"]):
            return df.join(broadcast(self.table), join_key, how)
        rows_per_salt = max(
            rows_per_task(df.sparkSession, self.facts["rows"]),
            self.facts["rows"] // MAX_SALTED_KEYS,
        )
        if self.facts["most"] <= rows_per_salt:
            return df.join(self.table.hint("merge"), join_key, how)

        n_salts = ceil(col("members") / rows_per_salt)
        hot_keys = broadcast(
            self.table.filter(n_salts > 1).select(join_key, n_salts.alias("lanes"))
        )
        salt = pmod(spark_partition_id(), coalesce("lanes", lit(1)))
        salted = (
            df.join(hot_keys, join_key, "left").withColumn("lane", salt).drop("lanes")
        )
        replicated_groups = self.table.withColumn(
            "lane", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(
            replicated_groups.hint("merge"), [join_key, "lane"], how
        ).drop("lane")


def join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Materialize ``groups``, which has one row per ``join_key`` with a ``members`` count, and join it to ``df``."""
    return Groups.measured(groups).join(df, join_key, how)


def repeat_rows(df: DataFrame, key_expr: Column, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``df`` zero or more times according to ``plan``, preserving all columns.

    ``plan`` has a ``row_key`` and a ``copies`` count for each row, and ``key_expr`` computes that key
    from ``df``. For rows that share a key, the copies are summed and distributed among them.
    """
    totals = plan.groupBy("row_key").agg(
        count("*").alias("members"), F.sum("copies").alias("copies")
    )
    changed_groups = Groups.measured(
        totals.filter("copies != members"),
        uneven=expr("count_if(copies % members > 0)"),
    )
    keyed = df.select(key_expr.alias("row_key"), struct("*").alias("row"))
    repeats = changed_groups.join(keyed, "row_key").select(
        "row", expr("coalesce(copies div members, 1) AS times")
    )
    if changed_groups.facts["uneven"]:
        remainders = changed_groups.table.select(
            "row_key", expr("copies % members AS times")
        ).filter("times > 0")
        remainder_rows = keyed.join(
            broadcast_if_small(remainders, changed_groups.facts["size"]), "row_key"
        )
        repeats = repeats.union(
            remainder_rows.groupBy("row_key")
            .agg(first("row"), first("times"))
            .drop("row_key")
        )
    count_col = f"times_{uuid.uuid4().hex}"
    unpacked = repeats.select("row.*", col("times").cast("int").alias(count_col))
    return unpacked.withColumn(
        count_col, explode(array_repeat(lit(0), col(count_col)))
    ).drop(count_col)
