"""Forecast each province's flood rate one day ahead."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    expr,
    isnotnull,
    lit,
    unix_date,
    zeroifnull,
)

from spatewatch.models.logistic import LogisticModel
from spatewatch.models.weather import reading_features
from spatewatch.operators.columns import alias_columns
from spatewatch.workspace import materialize_with_metrics

_STATE_FEATURES = ("previous_rate", "water", "rainfall")
_FEATURES = (*_STATE_FEATURES, *(f"{name}_change" for name in _STATE_FEATURES))


def build_forecast_features(readings: DataFrame) -> DataFrame:
    """Build one feature row per province and day with readings, with the next day as ``target_date``.

    The features are daily means and their day-over-day changes. ``actual_rate`` is
    null if the target day has no readings.
    """
    weather_features = reading_features()
    daily_df = readings.groupBy("province", "obs_date").agg(
        avg("is_flood").alias("previous_rate"),
        *(avg(weather_features[name]).alias(name) for name in ("water", "rainfall")),
    )
    window_spec = Window.partitionBy("province").orderBy(unix_date("obs_date"))
    previous_day = window_spec.rangeBetween(-1, -1)
    next_day = window_spec.rangeBetween(1, 1)
    changes = {
        f"{name}_change": zeroifnull(col(name) - F.max(name).over(previous_day))
        for name in _STATE_FEATURES
    }
    return daily_df.select(
        "province",
        date_add("obs_date", 1).alias("target_date"),
        F.max("previous_rate").over(next_day).alias("actual_rate"),
        *_STATE_FEATURES,
        *alias_columns(changes),
    )


def forecast_flood_rates(readings: DataFrame, forecast_start: date) -> DataFrame:
    """Train on target dates before ``forecast_start`` and predict ``forecast_rate`` from that date onward.

    Returns an empty DataFrame if there is no training data.
    """
    is_training_row = (col("target_date") < forecast_start) & isnotnull("actual_rate")
    features_df, stats = materialize_with_metrics(
        build_forecast_features(readings), known=count_if(is_training_row)
    )
    forecast_df = features_df.filter(col("target_date") >= forecast_start)
    output_cols = ("province", "target_date", "actual_rate", "previous_rate")
    if not stats["known"]:
        return forecast_df.select(
            *output_cols, lit(None).cast("double").alias("forecast_rate")
        ).limit(0)

    # Expand each day into a positive example weighted by its flood rate and a negative one weighted by 1 - rate.
    weighted_labels = expr(
        "stack(2, 1, actual_rate, 0, 1 - actual_rate) AS (is_flood, weight)"
    )
    train_df = features_df.filter(is_training_row).select(*_FEATURES, weighted_labels)
    model = LogisticModel.fit(
        train_df, _FEATURES, "is_flood", "weight", regParam=1e-3, tol=1e-10
    )
    return forecast_df.select(
        *output_cols,
        model.probability({name: col(name) for name in _FEATURES}).alias(
            "forecast_rate"
        ),
    )
