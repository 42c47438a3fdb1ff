"""Rankings and KPIs for DataFrames with one row per province."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from spatewatch.functions.styling import score_label
from spatewatch.workspace import materialize

HIGH_RISK = 0.70


def is_high_risk(score_col: str) -> Column:
    return col(score_col) >= HIGH_RISK


def risk_sort_order() -> list[Column]:
    """Return the sort order for all rankings: score and flood rate descending, then province, with nulls last."""
    return [
        desc_nulls_last("risk_score"),
        desc_nulls_last("flood_rate"),
        asc_nulls_last("province"),
    ]


def kpi_aggs() -> list[Column]:
    """Return the KPI aggregates for a page header. Provinces are weighted equally, regardless of sample count."""
    mean_score = avg("risk_score")
    return [
        count("*").alias("provinces_monitored"),
        mean_score.alias("avg_risk_score"),
        score_label(mean_score).alias("avg_risk_label"),
        count_if(is_high_risk("risk_score")).alias("high_risk_provinces"),
    ]


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in the given order, without moving all rows to a single partition.

    Rows are range-partitioned and sorted, then each partition is offset by the row count of the preceding ones.
    """
    helper_columns = {
        "sorted_range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(helper_columns))
    partition_stats = (
        sorted_df.groupBy("sorted_range").agg(F.min("serial"), count("*")).collect()
    )
    offsets = [0] * (max((row.sorted_range for row in partition_stats), default=0) + 1)
    preceding_count = 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_count + 1 - first_row_id
        preceding_count += row_count
    row_number = col("serial") + lit(offsets)[col("sorted_range")]
    return sorted_df.withColumn(output_col, row_number).drop(*helper_columns)
