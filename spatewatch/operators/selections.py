"""Filter options for the event page, and batch evaluation of filter selections.

Results are computed from summary cells aggregated by day, hour and province, never from individual events.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    size,
    struct,
    transform,
    when,
)

from spatewatch.functions.numeric import clip, weighted_mean
from spatewatch.functions.styling import map_caption
from spatewatch.functions.times import second_of_day, two_digits
from spatewatch.operators.joins import (
    compute_per_key_and_join,
    materialize_and_broadcast_if_small,
)
from spatewatch.operators.ranking import kpi_aggs, risk_sort_order
from spatewatch.operators.spreading import repartition_by_keys
from spatewatch.workspace import create_report_df

ALL_LOCATIONS = "All locations"
DEFAULT_MAP_POINTS = 15_000
MAP_POINT_LIMITS = (1_000, 60_000)

VIEW_REQUEST_SCHEMA = {
    "view_id": "bigint",
    "selected_date": "date",
    "selected_location": "string",
    "selected_hours": "array<int>",
    "max_points": "int",
}

_ALL_HOURS_MASK = 2**24 - 1
_SELECTION_KEYS = ("view_date", "location", "hour_mask")


@dataclass(frozen=True)
class Selection:
    """A set of filter values. Defaults to the latest day and all hours."""

    day: date | None = None
    location: str | None = ALL_LOCATIONS
    hours: Sequence[int] | None = None

    def among(self, available_hours: Sequence[int]) -> "Selection":
        """Return a copy restricted to ``available_hours``. If no hours remain, no hour filter applies."""
        return replace(
            self, hours=[hour for hour in self.hours or () if hour in available_hours]
        )

    def matches(self, latest_date: date | None) -> Column:
        """Build the filter predicate for events or summary cells."""
        condition = col("event_date") == lit(self.day or latest_date)
        if self.location not in (None, ALL_LOCATIONS):
            condition &= col("province") == self.location
        if self.hours:
            condition &= col("event_hour").isin(*self.hours)
        return condition

    def as_request(self, spark: SparkSession, max_points: int) -> DataFrame:
        """Convert the selection to a single-row DataFrame of view requests."""
        request = dict(
            zip(
                VIEW_REQUEST_SCHEMA,
                (0, self.day, self.location, self.hours, max_points),
            )
        )
        return create_report_df(spark, [request], VIEW_REQUEST_SCHEMA)


def count_events_per_hour(events_df: DataFrame) -> DataFrame:
    """Aggregate events into summary cells without scores, which filter options and record counts do not need."""
    return events_df.groupBy("event_date", "event_hour", "province").agg(
        count("*").alias("event_count"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def build_filter_options(cells_df: DataFrame) -> DataFrame:
    """Build the numbered options for the date, location and hour filters, and flag the defaults.

    Hour options are omitted if all events have the same time of day.
    """
    option_specs = [
        ("date", col("event_date").cast("string"), False),
        ("location", lit(ALL_LOCATIONS), True),
        ("location", col("province"), False),
        ("hour", concat(two_digits(col("event_hour")), lit(":00")), False),
    ]
    option_structs = [
        struct(
            lit(kind).alias("option_kind"),
            value.alias("option_value"),
            lit(sorts_first).alias("leads"),
        )
        for kind, value, sorts_first in option_specs
    ]
    options_df = (
        cells_df.select(
            inline(array(*option_structs)), "first_observed_at", "last_observed_at"
        )
        .groupBy("option_kind", "option_value", "leads")
        .agg(_earliest_second().alias("earliest"), _latest_second().alias("latest"))
    )
    kind = col("option_kind")
    kind_window = Window.partitionBy("option_kind")
    is_latest = col("option_value") == F.max("option_value").over(kind_window)
    return (
        options_df.withColumn(
            "times_vary",
            F.min("earliest").over(kind_window) < F.max("latest").over(kind_window),
        )
        .filter((kind != "hour") | col("times_vary"))
        .select(
            "option_kind",
            row_number()
            .over(kind_window.orderBy(desc("leads"), "option_value"))
            .alias("option_no"),
            "option_value",
            when(kind == "date", is_latest)
            .otherwise((kind == "hour") | col("leads"))
            .alias("is_default"),
        )
    )


def get_page_defaults(cells_df: DataFrame) -> tuple[date | None, list[int]]:
    """Return the latest date and the hours listed by ``build_filter_options``."""
    latest_date, hour_mask, times_vary = cells_df.agg(
        F.max("event_date"), _hour_mask_agg(), _earliest_second() < _latest_second()
    ).first()
    return latest_date, [
        hour for hour in range(24) if times_vary and hour_mask >> hour & 1
    ]


def compute_hour_precision(events_df: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's date range and whether its times of day vary enough for an hour filter."""
    second = second_of_day(col("observed_at"))
    return events_df.groupBy(*keys).agg(
        count("*").alias("event_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        bit_count(_hour_mask_agg()).alias("distinct_hours"),
        (F.min(second) < F.max(second)).alias("has_hour_precision"),
    )


def compute_selection_counts(requests_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Compute the record counts, hour summary and map caption for each view request.

    Hourly counts are collected into one row per date and location, so the join does not fan out.
    """
    hourly_df = (
        _explode_locations(cells_df)
        .groupBy("view_date", "location", "event_hour")
        .agg(F.sum("event_count").alias("events"))
    )
    counts_df = materialize_and_broadcast_if_small(
        hourly_df.groupBy("view_date", "location").agg(
            collect_list(struct("event_hour", "events")).alias("by_hour"),
            F.sum("events").alias("total"),
        )
    )
    daily_df = counts_df.filter(col("location") == ALL_LOCATIONS).select(
        "view_date", col("total").alias("day_total")
    )
    selection_total = expr(
        "aggregate(by_hour, 0L, (sum, one) -> sum + one.events * getbit(hour_mask, one.event_hour))"
    )
    point_limit = clip(
        coalesce("max_points", lit(DEFAULT_MAP_POINTS)), *MAP_POINT_LIMITS
    )
    return (
        _resolve_requests(requests_df, cells_df)
        .join(counts_df, ["view_date", "location"], "left")
        .join(daily_df, "view_date", "left")
        .withColumn("selection_total", selection_total)
        .fillna(0, ["day_total", "selection_total"])
        .withColumn("points_shown", least("selection_total", point_limit))
        .select(
            "view_id",
            "view_date",
            "hour_summary",
            "day_total",
            "selection_total",
            "points_shown",
        )
        .withColumn("caption", map_caption(col("points_shown"), col("selection_total")))
    )


def compute_selection_kpis(requests_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Compute the KPIs and highest-risk province for each view request.

    Each distinct selection is computed once, regardless of how many requests use it.
    """
    top_province = F.min(
        when(
            isnotnull("risk_score"),
            struct((-col("risk_score")).alias("negated"), "province"),
        )
    )

    def compute_kpis(selections_df: DataFrame) -> DataFrame:
        provinces_df = _aggregate_selected_provinces(selections_df, cells_df)
        return (
            provinces_df.groupBy(*_SELECTION_KEYS)
            .agg(*kpi_aggs(), top_province.alias("top"))
            .drop("avg_risk_label")
        )

    return compute_per_key_and_join(
        _resolve_requests(requests_df, cells_df),
        _SELECTION_KEYS,
        compute_kpis,
        "view_id",
    ).selectExpr(
        "view_id",
        "coalesce(provinces_monitored, 0) AS provinces_monitored",
        "avg_risk_score",
        "coalesce(high_risk_provinces, 0) AS high_risk_provinces",
        "top.province AS top_province",
        "-top.negated AS top_risk_score",
    )


def compute_selection_rankings(
    requests_df: DataFrame, cells_df: DataFrame
) -> DataFrame:
    """Rank the provinces for each view request. The size of the province lookup bounds each window partition."""
    rank = row_number().over(
        Window.partitionBy(*_SELECTION_KEYS).orderBy(*risk_sort_order())
    )

    def compute_rankings(selections_df: DataFrame) -> DataFrame:
        return _aggregate_selected_provinces(selections_df, cells_df).withColumn(
            "risk_rank", rank
        )

    ranked_df = compute_per_key_and_join(
        _resolve_requests(requests_df, cells_df),
        _SELECTION_KEYS,
        compute_rankings,
        "view_id",
        "inner",
    )
    return ranked_df.select(
        "view_id", "province", "risk_rank", "risk_score", "flood_rate", "sample_count"
    )


def _aggregate_selected_provinces(
    selections_df: DataFrame, cells_df: DataFrame
) -> DataFrame:
    hourly_df = cells_df.drop(
        "rainfall_mm_mean",
        "water_level_m_mean",
        "first_observed_at",
        "last_observed_at",
    )
    return (
        repartition_by_keys(selections_df, _SELECTION_KEYS)
        .join(
            materialize_and_broadcast_if_small(_explode_locations(hourly_df)),
            ["view_date", "location"],
        )
        .filter("getbit(hour_mask, event_hour) = 1")
        .groupBy(*_SELECTION_KEYS, "province")
        .agg(
            weighted_mean("risk_score", "scored_count").alias("risk_score"),
            expr("sum(flood_events) / sum(event_count) AS flood_rate"),
            expr("sum(event_count) AS sample_count"),
        )
    )


def _resolve_requests(requests_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Deduplicate requests, fill in defaults and encode the selected hours as the bitmask ``hour_mask``."""
    latest_date, available_hours = get_page_defaults(cells_df)
    hour_options = lit(available_hours).cast("array<int>")
    selected_hours = array_intersect(
        coalesce("selected_hours", hour_options), hour_options
    )
    hours_label = array_join(transform("chosen", two_digits), ", ")
    hour_mask = expr("aggregate(chosen, 0, (mask, hour) -> mask | shiftleft(1, hour))")
    num_hours = size("chosen")
    return (
        requests_df.select(*VIEW_REQUEST_SCHEMA)
        .distinct()
        .withColumn("chosen", selected_hours)
        .select(
            "view_id",
            coalesce("selected_date", lit(latest_date)).alias("view_date"),
            coalesce("selected_location", lit(ALL_LOCATIONS)).alias("location"),
            when(num_hours == 0, _ALL_HOURS_MASK)
            .otherwise(hour_mask)
            .alias("hour_mask"),
            when(num_hours == len(available_hours), "All")
            .when(num_hours == 0, "None")
            .otherwise(hours_label)
            .alias("hour_summary"),
            "max_points",
        )
    )


def _explode_locations(cells_df: DataFrame) -> DataFrame:
    """Explode each cell into one row per matching location filter: its province and ``ALL_LOCATIONS``."""
    locations = array_distinct(array("province", lit(ALL_LOCATIONS)))
    return cells_df.withColumnRenamed("event_date", "view_date").withColumn(
        "location", explode(locations)
    )


def _hour_mask_agg() -> Column:
    return expr("bit_or(shiftleft(1, event_hour))")


def _earliest_second() -> Column:
    return F.min(second_of_day(col("first_observed_at")))


def _latest_second() -> Column:
    return F.max(second_of_day(col("last_observed_at")))
