"""Events: readings that can be plotted on the map, each with its own risk score."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour, isnull, lit

from spatewatch.functions.draws import DEFAULT_SEED, normal_pair
from spatewatch.functions.geo import LAT_LIMITS, LON_LIMITS
from spatewatch.functions.numeric import (
    MIN_SCALING_RANGE,
    clip,
    round_half_even,
    weighted_mean,
    weighted_score,
)
from spatewatch.functions.styling import event_style
from spatewatch.functions.times import minute_label
from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.columns import alias_columns, with_columns_once
from spatewatch.operators.locating import with_centroid
from spatewatch.operators.windows import DateWindow
from spatewatch.schemas import METRICS
from spatewatch.workspace import materialize_with_metrics

# Weight of each factor in the event risk score.
EVENT_WEIGHTS = {
    "water_level_m": 0.42,
    "rainfall_mm": 0.30,
    "is_flood": 0.15,
    "humidity_percent": 0.08,
    "temperature_c": 0.05,
}

# Standard deviations, in degrees, of the jitter around an event's centroid.
LON_JITTER = 0.12
LAT_JITTER = 0.10

EVENT_SCHEMA = {
    "row_id": "bigint",
    "observed_at": "timestamp_ntz",
    "province": "string",
    **dict.fromkeys(METRICS, "double"),
    "is_flood": "int",
    **dict.fromkeys(
        ("lon_center", "lat_center", "lon", "lat", "event_risk_score"), "double"
    ),
    "event_date": "date",
    "event_hour": "int",
    "event_time_label": "string",
}

BOUNDS_SCHEMA = {
    f"{metric}_{bound}": "double" for metric in METRICS for bound in ("min", "max")
}


def extract_events(
    dataset: DataFrame, centroids: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Return valid readings that have a humidity value and a centroid, with date and time columns added."""
    readings = valid_readings(dataset, window)
    projected = with_columns_once(
        readings, {name: col(name) for name in ("province", "humidity_percent")}
    )
    events = with_centroid(
        projected.filter("humidity_percent IS NOT NULL"),
        centroids,
        "lon_center",
        "lat_center",
    )
    return with_time_parts(events.withColumn("event_date", col("obs_date")))


def with_time_parts(events: DataFrame) -> DataFrame:
    observed_at = col("observed_at")
    return events.withColumns(
        {"event_hour": hour(observed_at), "event_time_label": minute_label(observed_at)}
    )


@dataclass(frozen=True)
class EventScale:
    """Per-metric min-max scaling bounds used to score events, keyed as in ``BOUNDS_SCHEMA``."""

    bounds: Mapping[str, float | None]

    @classmethod
    def over(cls, events: DataFrame) -> "EventScale":
        """Compute the bounds of ``events`` in a single pass."""
        return cls(events.agg(*metric_bounds_aggs()).first().asDict())

    def scaled(self, metric: str) -> Column:
        """Min-max scale ``metric`` to [0, 1]. A constant or all-null metric scales to 0 for every event."""
        low = self.bounds[f"{metric}_min"]
        high = self.bounds[f"{metric}_max"]
        if low is None or high - low < MIN_SCALING_RANGE:
            return lit(0.0)
        return (col(metric) - low) / (high - low)

    def score(self) -> Column:
        """Build the event score expression. Out-of-bounds values scale outside [0, 1]; only the sum is clipped."""
        factors = {metric: self.scaled(metric) for metric in METRICS}
        return weighted_score(EVENT_WEIGHTS, {**factors, "is_flood": col("is_flood")})

    def apply(self, events: DataFrame) -> DataFrame:
        """Add ``event_risk_score``, which is null if any non-constant metric is null."""
        return events.withColumn("event_risk_score", self.score())


def metric_bounds_aggs(metrics: Sequence[str] = METRICS) -> list[Column]:
    """Return min and max aggregates for each metric, named as in ``BOUNDS_SCHEMA``."""
    return [
        expr(f"{bound}({metric}) AS {metric}_{bound}")
        for metric in metrics
        for bound in ("min", "max")
    ]


def merge_bounds_aggs() -> dict[str, Column]:
    """Return aggregates that merge per-group ``metric_bounds_aggs`` results into overall bounds."""
    return {
        f"{metric}_{bound}": expr(f"{bound}({metric}_{bound})")
        for metric in METRICS
        for bound in ("min", "max")
    }


def scored_events(dataset: DataFrame, centroids: DataFrame) -> DataFrame:
    """Extract all events and score them against their global bounds. Takes one pass for the bounds and no shuffle."""
    events = extract_events(dataset, centroids)
    return EventScale.over(events).apply(events)


def with_jitter(events: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``lon`` and ``lat`` jittered around the centroid, so a province's events do not overlap on the map."""
    lon_noise, lat_noise = normal_pair(col("row_id"), "scatter", seed)
    return events.withColumns(
        {
            "lon": clip(col("lon_center") + lon_noise * LON_JITTER, *LON_LIMITS),
            "lat": clip(col("lat_center") + lat_noise * LAT_JITTER, *LAT_LIMITS),
        }
    )


def style_events_for_map(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Format scored events for a map renderer, appending ``extra_columns`` unchanged."""
    score = col("event_risk_score")
    style = event_style(score, col("is_flood"))
    return events.select(
        "row_id",
        "province",
        score.alias("risk_score"),
        style.pop("risk_label").alias("risk_label"),
        style.pop("flood_label").alias("flood_label"),
        round_half_even(col("rainfall_mm"), 2).alias("rainfall_mm"),
        round_half_even(col("water_level_m"), 2).alias("water_level_m"),
        "event_time_label",
        *alias_columns(style),
        *extra_columns,
    )


@dataclass(frozen=True)
class EventSummary:
    """Per-group event aggregates and mean scores, plus global statistics collected in the same pass.

    ``cells`` may contain several rows per group; use ``roll_up_summary`` to reduce them to one.
    """

    cells: DataFrame
    scale: EventScale
    newest_day: date | None


def summarize_events(events: DataFrame, *keys: str | Column) -> EventSummary:
    """Summarize events by ``event_date`` and ``keys`` in a single pass.

    Scoring each event would need an extra pass to compute the bounds. The score is linear in the
    metrics, so a group's mean score is computed from its metric means instead. Events with a null
    temperature are grouped separately because their score may be null.
    """
    aggregated = events.groupBy(
        "event_date", *keys, isnull("temperature_c").alias("lacks_temperature")
    ).agg(
        expr("count(*) AS event_count"),
        expr("sum(is_flood) AS flood_events"),
        expr("min(observed_at) AS first_observed_at"),
        expr("max(observed_at) AS last_observed_at"),
        *(expr(f"avg({factor}) AS {factor}") for factor in EVENT_WEIGHTS),
        *metric_bounds_aggs(),
    )
    materialized, stats = materialize_with_metrics(
        aggregated, newest_day=F.max("event_date"), **merge_bounds_aggs()
    )
    scale = EventScale({name: stats[name] for name in BOUNDS_SCHEMA})
    summary_df = materialized.withColumn("risk_score", scale.score()).selectExpr(
        *materialized.columns[: len(keys) + 1],
        "event_count",
        "flood_events",
        "rainfall_mm AS rainfall_mm_mean",
        "water_level_m AS water_level_m_mean",
        "if(risk_score IS NULL, 0, event_count) AS scored_count",
        "risk_score",
        "first_observed_at",
        "last_observed_at",
    )
    return EventSummary(summary_df, scale, stats["newest_day"])


def roll_up_summary(summary_df: DataFrame, *keys: str) -> DataFrame:
    """Roll summary rows up to one per value of ``keys``. The result can be rolled up further."""
    return summary_df.groupBy(*keys).agg(
        expr("sum(event_count) AS event_count"),
        expr("sum(flood_events) AS flood_events"),
        weighted_mean("rainfall_mm_mean", "event_count").alias("rainfall_mm_mean"),
        weighted_mean("water_level_m_mean", "event_count").alias("water_level_m_mean"),
        expr("sum(scored_count) AS scored_count"),
        weighted_mean("risk_score", "scored_count").alias("risk_score"),
        expr("min(first_observed_at) AS first_observed_at"),
        expr("max(last_observed_at) AS last_observed_at"),
        expr("sum(flood_events) / sum(event_count) AS flood_rate"),
    )


def count_events_per_day(summary_df: DataFrame) -> DataFrame:
    """Return each day's total event count as ``population``, for use in sampling."""
    return summary_df.groupBy("event_date").agg(
        F.sum("event_count").alias("population")
    )
