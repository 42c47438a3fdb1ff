"""Sessionize each province's flood reports into episodes separated by an inactivity gap.

A session window would shuffle all of a province's reports to one task. Reports in the same gap-sized
time bucket always belong to one episode, so they are pre-aggregated per bucket. Only the resulting
spans, a few per day, are sorted and merged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from spatewatch.functions.times import epoch_second

EPISODE_GAP_HOURS = 6

EPISODE_SCHEMA = {
    "province": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "flood_readings": "bigint",
    "peak_water_level_m": "double",
    "peak_rainfall_mm": "double",
}


def build_flood_spans(
    readings: DataFrame, gap_hours: int = EPISODE_GAP_HOURS
) -> DataFrame:
    """Aggregate flood reports into partial episodes, one per province and time bucket."""
    reports = readings.filter("is_flood = 1").selectExpr(
        "province",
        "observed_at AS started_at",
        "observed_at AS ended_at",
        "1 AS flood_readings",
        "water_level_m AS peak_water_level_m",
        "rainfall_mm AS peak_rainfall_mm",
    )
    return _aggregate_spans(
        reports, floor(epoch_second(col("started_at")) / (gap_hours * 3600))
    )


def merge_flood_spans(
    spans: DataFrame, gap_hours: int = EPISODE_GAP_HOURS
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_hours`` apart. Complete episodes are also valid input."""
    window_spec = Window.partitionBy("province").orderBy(
        epoch_second(col("started_at"))
    )
    latest_end = F.max(epoch_second(col("ended_at"))).over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "follows_gap", epoch_second(col("started_at")) - latest_end > gap_hours * 3600
    )
    return _aggregate_spans(flagged_df, count_if("follows_gap").over(window_spec))


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.withColumn("group", group_key)
        .groupBy("province", "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("flood_readings").alias("flood_readings"),
            F.max("peak_water_level_m").alias("peak_water_level_m"),
            F.max("peak_rainfall_mm").alias("peak_rainfall_mm"),
        )
        .drop("group")
    )
