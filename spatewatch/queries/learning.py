"""Machine learning queries that train models on historical data and apply them to held-out dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spatewatch.models.flood_chance import (
    fit_score_weights,
    train_flood_classifier,
    with_flood_probability,
)
from spatewatch.models.forecast import forecast_flood_rates
from spatewatch.models.logistic import LogisticModel
from spatewatch.models.regimes import cluster_regimes
from spatewatch.models.temperature import TemperatureModel, with_filled_temperature
from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.events import extract_events
from spatewatch.operators.locating import filter_known_provinces
from spatewatch.operators.windows import DateWindow
from spatewatch.queries.inputs import LAST_WEEK_START, Inputs
from spatewatch.workspace import make_temp_path

_TRAINING_WINDOW = DateWindow(date.min, LAST_WEEK_START - timedelta(days=1))
_HOLDOUT_WINDOW = DateWindow(LAST_WEEK_START, date.max)


def flood_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit water level, rainfall and humidity weights to the flood labels, for tuning the risk score."""
    return fit_score_weights(Inputs(spark, data_dir).events)


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into four weather regimes, from calm to severe, and report the flood rate of each."""
    return cluster_regimes(Inputs(spark, data_dir).events)


def flood_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the flood probability of each holdout reading, using a saved model trained on earlier data."""
    observations = Inputs(spark, data_dir).observations
    holdout = valid_readings(observations, _HOLDOUT_WINDOW)
    model = train_flood_classifier(valid_readings(observations, _TRAINING_WINDOW))
    if model is None:
        return holdout.select(
            "row_id", "is_flood", lit(None).cast("double").alias("flood_probability")
        ).limit(0)
    model_path = make_temp_path(spark, "flood-model")
    model.save(spark, model_path)
    predictions = with_flood_probability(holdout, LogisticModel.load(spark, model_path))
    return predictions.select("row_id", "is_flood", "flood_probability")


def temperature_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's temperature, imputing missing values."""
    inputs = Inputs(spark, data_dir)
    model = TemperatureModel.fit(
        extract_events(inputs.observations, inputs.centroids, _TRAINING_WINDOW)
    )
    imputed = with_filled_temperature(inputs.events, model)
    return imputed.select(
        "row_id", "temperature_c", "predicted_c", "filled_c", "was_filled"
    )


def next_day_flood_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the next-day flood rate forecast, starting two weeks before month end."""
    inputs = Inputs(spark, data_dir)
    readings = filter_known_provinces(inputs.readings, inputs.centroids)
    first_target_date = LAST_WEEK_START - timedelta(weeks=1)
    return forecast_flood_rates(readings, first_target_date).dropna(
        subset=["actual_rate"]
    )
