"""Impute missing event temperatures, which are required for risk scoring."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, cos, count, expr, isnull, lit, sin

from spatewatch.functions.numeric import clip, weighted_mean
from spatewatch.functions.times import second_of_day
from spatewatch.models.weather import reading_features
from spatewatch.operators.joins import broadcast_if_small, estimated_bytes_agg
from spatewatch.workspace import materialize_with_metrics

_TARGET = "temperature_c"

# Cleaning does not validate ranges, so clip the target to keep a single outlier from dominating the fit.
_TARGET_LIMITS = (-400.0, 400.0)


def _build_features() -> dict[str, Column]:
    weather_features = reading_features()
    angle = second_of_day(col("observed_at")) * (math.tau / 86400)
    return {
        **{name: weather_features[name] for name in ("water", "rainfall", "humidity")},
        "day_sine": sin(angle),
        "day_cosine": cos(angle),
    }


@dataclass(frozen=True)
class TemperatureModel:
    """Fixed-effects regression with per-province intercepts and shared slopes for weather and time of day."""

    slopes: Mapping[str, float]
    levels: DataFrame
    common_level: float

    @classmethod
    def fit(cls, events: DataFrame) -> "TemperatureModel | None":
        """Fit by least squares in one pass over events with a temperature. Return None if there are none.

        Slopes are computed from pooled within-province covariances, so the linear system stays
        small regardless of the number of provinces.
        """
        features = _build_features()
        columns = [*features, _TARGET]
        cov_indices = {
            f"cov_{i}_{j}": (i, j)
            for i, j in combinations_with_replacement(range(len(columns)), 2)
        }
        province_stats = (
            events.dropna(subset=[_TARGET])
            .withColumns({**features, _TARGET: clip(col(_TARGET), *_TARGET_LIMITS)})
            .groupBy("province")
            .agg(
                count("*").alias("events"),
                *(expr(f"avg({name}) AS {name}") for name in columns),
                *(
                    expr(f"covar_pop({columns[i]}, {columns[j]}) AS {cov_col}")
                    for cov_col, (i, j) in cov_indices.items()
                ),
            )
        )
        pooled_aggs = {
            name: weighted_mean(name, "events") for name in (*columns, *cov_indices)
        }
        moments, pooled_stats = materialize_with_metrics(
            province_stats, size=estimated_bytes_agg(province_stats), **pooled_aggs
        )
        if pooled_stats[_TARGET] is None:
            return None
        covariance = np.empty((len(columns), len(columns)))
        for cov_col, (i, j) in cov_indices.items():
            covariance[i, j] = covariance[j, i] = pooled_stats[cov_col]
        solution = np.linalg.lstsq(
            covariance[:-1, :-1], covariance[:-1, -1], rcond=1e-10
        )[0]
        slopes = dict(zip(features, solution.tolist()))
        intercept = col(_TARGET) - sum(
            col(name) * slope for name, slope in slopes.items()
        )
        global_intercept = pooled_stats[_TARGET] - sum(
            pooled_stats[name] * slope for name, slope in slopes.items()
        )
        intercepts = broadcast_if_small(
            moments.select("province", intercept.alias("level")), pooled_stats["size"]
        )
        return cls(slopes, intercepts, global_intercept)

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``predicted_c``. Provinces not seen in training fall back to the global intercept."""
        linear_term = sum(
            value * self.slopes[name] for name, value in _build_features().items()
        )
        prediction = coalesce("level", lit(self.common_level)) + linear_term
        return (
            events.join(self.levels, "province", "left")
            .withColumn("predicted_c", prediction)
            .drop("level")
        )


def with_filled_temperature(
    events: DataFrame, model: TemperatureModel | None
) -> DataFrame:
    """Add ``predicted_c``, ``filled_c`` (the measured value, or the prediction if null) and ``was_filled``."""
    predictions = (
        model.predict(events)
        if model
        else events.withColumn("predicted_c", lit(None).cast("double"))
    )
    return predictions.withColumns(
        {"filled_c": coalesce(_TARGET, "predicted_c"), "was_filled": isnull(_TARGET)}
    )
