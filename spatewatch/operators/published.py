"""Backtesting: look up the score shown on the province page at the time of each reading.

This is an as-of join. Joining on province and filtering by time would pair every reading with
every record of its province. Instead, published scores are collected into one sorted array per
province and hour, and each reading searches only its own array. Readings have one-second precision,
so only the latest record as of each second is needed, which caps each array at 3,601 entries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    floor,
    isnull,
    last,
    lit,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from spatewatch.functions.numeric import clip, weighted_mean
from spatewatch.functions.times import epoch_second
from spatewatch.operators.history import DEFAULT_LOOKBACK_DAYS
from spatewatch.operators.joins import compute_per_key_and_join
from spatewatch.operators.timelines import with_as_of_entry
from spatewatch.workspace import materialize

# Reading timestamps are in Indochina Time.
DEFAULT_UTC_OFFSET_HOURS = 7

_SECONDS_PER_HOUR = 3600


def with_published_score(
    readings: DataFrame,
    records: DataFrame,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    row_key: str = "row_id",
) -> DataFrame:
    """Add ``published_at`` and ``published_score`` from the province's latest record as of each reading."""
    keyed_readings = _with_hour(
        readings.withColumn(
            "second", epoch_second(col("observed_at"), utc_offset_hours)
        )
    )
    joined = compute_per_key_and_join(
        keyed_readings,
        ["province", "hour"],
        lambda province_hours: _build_hourly_score_timelines(province_hours, records),
        row_key,
    )
    is_recent = (
        unix_seconds("entry.detected_at")
        >= col("second") - lookback_days * 24 * _SECONDS_PER_HOUR
    )
    return with_as_of_entry(
        joined, "shown", "second", longest=_SECONDS_PER_HOUR + 1
    ).select(
        *readings.columns,
        when(is_recent, col("entry.detected_at")).alias("published_at"),
        when(is_recent, col("entry.risk_score")).alias("published_score"),
    )


def compute_calibration(
    readings: DataFrame,
    records: DataFrame,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute the observed flood rate in ten equal-width score bands. Band -1 holds readings with no score."""
    count_aggs = count("*").alias("readings"), F.sum("is_flood").alias("floods")
    timestamp_counts = materialize(
        readings.groupBy("province", "observed_at").agg(*count_aggs)
    )
    band = coalesce(clip(col("published_score") * 10, 0.0, 9.0).cast("int"), lit(-1))
    return (
        with_published_score(
            timestamp_counts,
            records,
            utc_offset_hours,
            lookback_days,
            row_key="observed_at",
        )
        .groupBy(band.alias("score_band"))
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum("floods").alias("flood_events"),
            (F.sum("floods") / F.sum("readings")).alias("flood_rate"),
            weighted_mean("published_score", "readings").alias("mean_score"),
            count_distinct("province").alias("province_count"),
        )
    )


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", floor(col("second") / _SECONDS_PER_HOUR))


def _build_hourly_score_timelines(
    province_hours: DataFrame, records: DataFrame
) -> DataFrame:
    """Build a sorted ``shown`` array per province and hour: the last record before the hour, then those within it."""
    effective_second = unix_seconds(
        col("detected_at") + expr("INTERVAL '0.999999' SECOND")
    )
    publications = (
        records.dropna(subset=["province", "detected_at"])
        .groupBy("province", effective_second.alias("second"))
        .agg(F.max(struct("detected_at", "event_end", "risk_score")).alias("newest"))
        .select(
            "province",
            "second",
            struct("second", "newest.detected_at", "newest.risk_score").alias("entry"),
        )
    )
    prior_hours_window = (
        Window.partitionBy("province")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_entry = last(expr("try_element_at(entries, -1)"), ignorenulls=True).over(
        prior_hours_window
    )
    return (
        _with_hour(publications)
        .unionByName(province_hours, allowMissingColumns=True)
        .groupBy("province", "hour")
        .agg(
            sort_array(collect_list("entry")).alias("entries"),
            bool_or(isnull("entry")).alias("is_asked"),
        )
        .withColumn("shown", array_compact(concat(array(previous_entry), "entries")))
        .filter("is_asked AND size(shown) > 0")
        .select("province", "hour", "shown")
    )
