"""Parse and validate raw text observations into typed readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, make_dt_interval

from spatewatch.functions.parsing import (
    parse_flag,
    local_time,
    may_be_in_date_range,
    number,
    province_name,
)
from spatewatch.operators.columns import with_columns_once
from spatewatch.operators.windows import DateWindow
from spatewatch.schemas import RAW_FIELDS, READING_SCHEMA, require_columns

LATE_AFTER_HOURS = 48


def parse_observations(observations: DataFrame) -> DataFrame:
    """Parse the seven required fields into typed columns. Unparseable values become null.

    Other columns pass through. Fields not used in validation remain plain projections, so
    column pruning skips reading and parsing them in jobs that do not use them.
    """
    require_columns(observations, RAW_FIELDS, "The dataset")
    validation_cols = {
        "observed_at": local_time("date"),
        "rainfall_mm": number("rainfall_mm"),
        "water_level_m": number("water_level_m"),
        "is_flood": parse_flag("is_flood"),
    }
    other_cols = {
        "obs_date": col("observed_at").cast("date"),
        "province": province_name("province"),
        "temperature_c": number("temperature_c"),
        "humidity_percent": number("humidity_percent"),
    }
    return (
        with_columns_once(observations, validation_cols)
        .withColumns(other_cols)
        .drop("date")
    )


def is_valid() -> Column:
    """Check whether a parsed row has a non-null timestamp, rainfall, water level and flood flag."""
    return expr(
        "observed_at IS NOT NULL AND rainfall_mm IS NOT NULL AND water_level_m IS NOT NULL AND is_flood IS NOT NULL"
    )


def is_late(hours: int = LATE_AFTER_HOURS) -> Column:
    """Check whether a reading was received more than ``hours`` after it was observed."""
    return col("received_at") > col("observed_at") + make_dt_interval(hours=lit(hours))


def valid_readings(df: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Return valid, typed readings, optionally filtered to dates within ``window``.

    Already cleaned input skips parsing and validation, so the date filter is pushed down to
    the scan. Readings are not deduplicated and value ranges are not checked.
    """
    if _is_cleaned(df):
        readings = df
    else:
        require_columns(df, RAW_FIELDS, "The dataset")
        candidates = (
            df.filter(may_be_in_date_range("date", window.start, window.end))
            if window
            else df
        )
        readings = parse_observations(candidates).filter(is_valid())
    return readings.filter(window.holds(col("obs_date"))) if window else readings


def parse_observation_dates(df: DataFrame) -> DataFrame:
    """Return ``obs_date`` for every row, valid or not, reading only one source column."""
    return df.select(
        "obs_date"
        if _is_cleaned(df)
        else local_time("date").cast("date").alias("obs_date")
    )


def _is_cleaned(df: DataFrame) -> bool:
    return READING_SCHEMA.items() <= dict(df.dtypes).items()
