"""Weather feature engineering shared by the models."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, coalesce, col, expr, isnull, lit

from spatewatch.functions.numeric import clip
from spatewatch.operators.columns import alias_columns
from spatewatch.operators.events import EventScale, metric_bounds_aggs
from spatewatch.workspace import cached

FEATURE_COLUMNS = {
    "water": "water_level_m",
    "rainfall": "rainfall_mm",
    "humidity": "humidity_percent",
}


def reading_features() -> dict[str, Column]:
    """Return non-null feature expressions, clipped and transformed to limit the influence of faulty gauges."""
    return {
        "water": asinh(clip(col("water_level_m"), -1e3, 1e3) / 5),
        "rainfall": asinh(clip(col("rainfall_mm"), -1e4, 1e4) / 100),
        "humidity": coalesce(clip(col("humidity_percent"), 0.0, 100.0) - 80, lit(0.0)),
        "temperature": coalesce(clip(col("temperature_c"), -50.0, 60.0) - 25, lit(0.0)),
        "no_humidity": isnull("humidity_percent").cast("double"),
        "no_temperature": isnull("temperature_c").cast("double"),
    }


@dataclass(frozen=True)
class ScaledWeather:
    """Scaled features and event counts. ``points`` holds the ``FEATURE_COLUMNS`` and ``is_flood`` of each event."""

    points: DataFrame
    event_count: int
    flood_count: int


@contextmanager
def scaled_weather(events: DataFrame) -> Iterator[ScaledWeather]:
    """Yield event features scaled to [0, 1], caching the input without a shuffle for iterative algorithms."""
    metrics = list(FEATURE_COLUMNS.values())
    with cached(events.select("is_flood", *metrics)) as cached_df:
        count_aggs = expr("count(*) AS events"), expr("sum(is_flood) AS floods")
        stats = cached_df.agg(*count_aggs, *metric_bounds_aggs(metrics)).first()
        scaler = EventScale(stats.asDict())
        scaled_cols = alias_columns(
            {
                feature: scaler.scaled(metric)
                for feature, metric in FEATURE_COLUMNS.items()
            }
        )
        yield ScaledWeather(
            cached_df.select("is_flood", *scaled_cols), stats.events, stats.floods or 0
        )
