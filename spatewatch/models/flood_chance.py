"""Flood probability models trained on weather measurements, with reported flood flags as labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor

from spatewatch.models.logistic import COEFFICIENT_SCHEMA, INTERCEPT, LogisticModel
from spatewatch.models.weather import FEATURE_COLUMNS, reading_features, scaled_weather
from spatewatch.operators.columns import alias_columns
from spatewatch.workspace import materialize_with_metrics, create_report_df

_WEIGHT_REPORT_SCHEMA = {
    **COEFFICIENT_SCHEMA,
    "weight_share": "double",
    "event_count": "bigint",
}

# Bin width per feature, narrow enough that flood probability is nearly constant within a bin.
_BIN_WIDTHS = {
    "water": 0.01,
    "rainfall": 0.05,
    "humidity": 10.0,
    "temperature": 4.0,
    "no_humidity": 1.0,
    "no_temperature": 1.0,
}


def train_flood_classifier(readings: DataFrame) -> LogisticModel | None:
    """Train a flood classifier on all given readings. Return None if the input is empty.

    A single pass aggregates the readings into fixed-width bins. The solver then iterates over the
    bins, weighted by their counts, so its cost does not grow with the input size.
    """
    features = reading_features()
    binned_df = (
        readings.select("is_flood", *alias_columns(features))
        .groupBy(
            "is_flood",
            *(floor(col(name) / width) for name, width in _BIN_WIDTHS.items())
        )
        .agg(
            count("*").alias("readings"), *(avg(name).alias(name) for name in features)
        )
        .select("is_flood", "readings", *features)
    )
    train_df, stats = materialize_with_metrics(binned_df, cells=count("*"))
    if not stats["cells"]:
        return None
    return LogisticModel.fit(
        train_df, list(features), "is_flood", "readings", regParam=1e-4, tol=1e-9
    )


def with_flood_probability(readings: DataFrame, model: LogisticModel) -> DataFrame:
    """Add ``flood_probability``. Also supports streaming DataFrames."""
    return readings.withColumn(
        "flood_probability", model.probability(reading_features())
    )


def fit_score_weights(events: DataFrame, l2_penalty: float = 1e-4) -> DataFrame:
    """Fit weights that predict the flood flag from scaled water level, rainfall and humidity.

    Minimizes the mean log loss plus ``l2_penalty`` times the sum of the squared weights. Returns
    an empty DataFrame unless both classes are present.
    """
    coefficients = {}
    with scaled_weather(events) as weather:
        if 0 < weather.flood_count < weather.event_count:
            coefficients = LogisticModel.fit_exactly(
                weather.points, list(FEATURE_COLUMNS), "is_flood", l2_penalty
            ).coefficients
    l1_norm = sum(
        abs(coefficient)
        for term, coefficient in coefficients.items()
        if term != INTERCEPT
    )
    rows = [
        {
            "term": term,
            "coefficient": coefficient,
            "weight_share": (
                abs(coefficient) / l1_norm if l1_norm and term != INTERCEPT else None
            ),
            "event_count": weather.event_count,
        }
        for term, coefficient in coefficients.items()
    ]
    return create_report_df(events.sparkSession, rows, _WEIGHT_REPORT_SCHEMA)
