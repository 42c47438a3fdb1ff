"""Partial aggregates (counts and sums) of readings that can be merged in any order.

Means are only computed at the end, so merging totals across days, deliveries or micro-batches gives
the same result as a single pass over all readings. Every step aggregates map-side before the shuffle,
so a dominant province does not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from spatewatch.operators.cleaning import parse_observation_dates, valid_readings
from spatewatch.operators.joins import estimated_bytes_agg
from spatewatch.operators.windows import FALLBACK_DAYS_BACK, DateWindow
from spatewatch.schemas import METRICS
from spatewatch.workspace import materialize_with_metrics

_ADDITIVE_TOTALS_SCHEMA = {
    "sample_count": "bigint",
    "flood_events": "bigint",
    **{f"{metric}_sum": "double" for metric in METRICS},
    **{f"{metric}_count": "bigint" for metric in METRICS},
}
TOTALS_SCHEMA = {**_ADDITIVE_TOTALS_SCHEMA, "event_start": "date", "event_end": "date"}


def reading_totals_aggs() -> list[Column]:
    """Return the aggregate expressions that reduce a group of readings to one row of totals."""
    return [
        expr("count(*) AS sample_count"),
        expr("sum(is_flood) AS flood_events"),
        *(expr(f"sum({metric}) AS {metric}_sum") for metric in METRICS),
        *(expr(f"count({metric}) AS {metric}_count") for metric in METRICS),
        expr("min(obs_date) AS event_start"),
        expr("max(obs_date) AS event_end"),
    ]


def merge_totals_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return [
        *(expr(f"sum({name}) AS {name}") for name in _ADDITIVE_TOTALS_SCHEMA),
        expr("min(event_start) AS event_start"),
        expr("max(event_end) AS event_end"),
    ]


def with_means(totals_df: DataFrame) -> DataFrame:
    """Add ``flood_rate`` and each metric's mean, which is null if the metric has no values."""
    means = {
        f"{metric}_mean": expr(f"try_divide({metric}_sum, {metric}_count)")
        for metric in METRICS
    }
    return totals_df.withColumns(
        {"flood_rate": expr("try_divide(flood_events, sample_count)"), **means}
    )


def count_readings_per_day(readings_df: DataFrame, count: str = "1") -> dict[date, int]:
    """Return reading counts per observed date, in order. Safe to collect: parseable dates span only 584 years."""
    return dict(
        sorted(readings_df.groupBy("obs_date").agg(expr(f"sum({count})")).collect())
    )


@dataclass(frozen=True)
class DailyTotals:
    """Materialized totals per province and ``obs_date``, with their ``size`` in bytes and sorted ``days``."""

    rows: DataFrame
    size: int
    days: Sequence[date]

    @classmethod
    def of_readings(cls, readings_df: DataFrame) -> "DailyTotals":
        return cls.of_totals(
            readings_df.groupBy("province", "obs_date").agg(*reading_totals_aggs())
        )

    @classmethod
    def of_totals(cls, totals_df: DataFrame) -> "DailyTotals":
        materialized_df, metrics = materialize_with_metrics(
            totals_df, size=estimated_bytes_agg(totals_df), days=collect_set("obs_date")
        )
        return cls(materialized_df, metrics["size"], sorted(metrics["days"]))

    @property
    def span(self) -> DateWindow | None:
        """The date range from the first to the last reading, or None if there are no readings."""
        return DateWindow(self.days[0], self.days[-1]) if self.days else None

    @property
    def newest_week(self) -> DateWindow | None:
        """The latest week of data, used as the fallback window, or None if there are no readings."""
        return (
            DateWindow.ending(self.days[-1], FALLBACK_DAYS_BACK) if self.days else None
        )

    def effective_window(self, requested: DateWindow) -> DateWindow:
        """Return ``requested``, or the fallback window if ``requested`` has no readings and a fallback exists."""
        return (
            requested
            if any(requested.start <= day <= requested.end for day in self.days)
            else self.newest_week or requested
        )

    def per_province(self, window: DateWindow) -> DataFrame:
        return (
            self.rows.filter(window.holds(col("obs_date")))
            .groupBy("province")
            .agg(*merge_totals_aggs())
        )


@dataclass(frozen=True)
class WindowTotals:
    """Totals per province over a run's effective window, and the date of the last reading in that window."""

    window: DateWindow
    provinces: DataFrame
    records_used: int
    last_day: date | None

    @classmethod
    def over(cls, raw_df: DataFrame, window: DateWindow) -> "WindowTotals":
        provinces_df = (
            valid_readings(raw_df, window)
            .groupBy("province")
            .agg(*reading_totals_aggs())
        )
        materialized_df, metrics = materialize_with_metrics(
            provinces_df, records=F.sum("sample_count"), last=F.max("event_end")
        )
        return cls(window, materialized_df, metrics["records"] or 0, metrics["last"])


def compute_window_totals(raw_df: DataFrame, requested: DateWindow) -> WindowTotals:
    """Compute totals over the requested window, falling back to the latest week if it has no valid readings.

    Only rows in the window are parsed. The fallback week is first determined from the dates alone;
    the other fields of all rows are parsed only if the latest date has no valid reading.
    """
    requested_totals = WindowTotals.over(raw_df, requested)
    if requested_totals.records_used:
        return requested_totals
    for dates_df in (parse_observation_dates(raw_df), valid_readings(raw_df)):
        if latest_date := dates_df.agg(F.max("obs_date")).first()[0]:
            fallback_totals = WindowTotals.over(
                raw_df, DateWindow.ending(latest_date, FALLBACK_DAYS_BACK)
            )
            if fallback_totals.last_day == latest_date:
                return fallback_totals
    return requested_totals
