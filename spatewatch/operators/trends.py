"""Day-over-day trends in event risk.

``daily_df`` has one row per ``event_date`` and mapped province, so window partitions stay small: those by
date are bounded by the size of the province lookup, and those by province by the number of days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    isnotnull,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from spatewatch.operators.ranking import is_high_risk, risk_sort_order


def with_daily_rank(daily_df: DataFrame) -> DataFrame:
    """Add ``risk_rank``, starting at 1 within each day."""
    rank_window = Window.partitionBy("event_date").orderBy(*risk_sort_order())
    return daily_df.withColumn("risk_rank", row_number().over(rank_window))


def compute_rank_changes(daily_df: DataFrame) -> DataFrame:
    """Return daily rankings with the previous calendar day's rank and score, if the province has data for that day."""
    province_window = Window.partitionBy("province").orderBy("event_date")
    has_previous_day = lag("event_date").over(province_window) == date_sub(
        "event_date", 1
    )
    return (
        with_daily_rank(daily_df)
        .withColumn(
            "previous_rank",
            when(has_previous_day, lag("risk_rank").over(province_window)),
        )
        .withColumn(
            "previous_score",
            when(has_previous_day, lag("risk_score").over(province_window)),
        )
        .withColumn("places_gained", col("previous_rank") - col("risk_rank"))
    )


def find_high_risk_spells(daily_df: DataFrame, latest_date: date | None) -> DataFrame:
    """Return one row per province and streak of consecutive high-risk days, with its earliest peak."""
    day_number = unix_date("event_date")
    spell_id = day_number - row_number().over(
        Window.partitionBy("province").orderBy("event_date")
    )
    return (
        daily_df.filter(is_high_risk("risk_score"))
        .withColumn("spell", spell_id)
        .groupBy("province", "spell")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.max("risk_score").alias("peak_score"),
            max_by("event_date", struct("risk_score", -day_number)).alias("peak_date"),
            F.sum("flood_events").alias("flood_events"),
            (F.max("event_date") == lit(latest_date)).alias("ongoing"),
        )
        .drop("spell")
    )


def get_top_risk_events(events_df: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` highest-scoring events per province and day, with their ``event_rank``.

    Spark applies the limit within each input partition before it shuffles.
    """
    rank_window = Window.partitionBy("event_date", "province").orderBy(
        desc("event_risk_score"), "row_id"
    )
    ranked_df = events_df.filter(isnotnull("event_risk_score")).withColumn(
        "event_rank", row_number().over(rank_window)
    )
    return ranked_df.filter(col("event_rank") <= count)
