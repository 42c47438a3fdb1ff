"""Lag and as-of lookups that avoid processing a whole timeline in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, struct

from spatewatch.operators.ranking import with_global_row_number


def with_preceding(
    df: DataFrame, keys: Sequence[str], time_col: str, *value_cols: str
) -> DataFrame:
    """Add ``preceding``: a struct of ``time_col`` and ``value_cols`` from the previous row with the same ``keys``.

    ``lag`` would sort all rows of a hot key in one task. Instead, rows are numbered in one distributed
    sort and self-joined on the row number, which hot keys and bursts cannot skew. Keys must not be null.
    """
    numbered_df = with_global_row_number(
        df, [col(name) for name in (*keys, time_col)], "position"
    )
    lagged_df = numbered_df.select(
        (col("position") + 1).alias("position"),
        *keys,
        struct(time_col, *value_cols).alias("preceding"),
    )
    return numbered_df.join(lagged_df, ["position", *keys], "left").select(
        *df.columns, "preceding"
    )


def with_as_of_entry(
    df: DataFrame, timeline_col: str, time_col: str, longest: int
) -> DataFrame:
    """Add ``entry``: the last struct in the array ``timeline_col`` whose ``time_col`` is at or before the row's.

    The array must be sorted by that field and have at most ``longest`` elements. The binary search is
    unrolled because a lambda would fall back from codegen and copy the array for every row.
    """
    search_df = df.withColumn("place", lit(-1))
    for power in reversed(range(longest.bit_length())):
        next_index = f"place + {2**power}"
        step_expr = f"if(get({timeline_col}, {next_index}).{time_col} <= {time_col}, {next_index}, place)"
        search_df = search_df.withColumn("place", expr(step_expr))
    return search_df.withColumn("entry", get(timeline_col, "place")).drop("place")
