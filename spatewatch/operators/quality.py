"""Data quality reports on what cleaning drops or misses: invalid fields, unmatched provinces, duplicates and gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sequence,
    split,
    struct,
    unix_date,
    when,
)

from spatewatch.functions.numeric import MIN_SCALING_RANGE
from spatewatch.functions.parsing import (
    NO_PROVINCE,
    is_missing,
    local_time,
    number,
    province_name,
)
from spatewatch.operators.columns import alias_columns, with_columns_once
from spatewatch.operators.locating import filter_known_provinces, with_located_flag
from spatewatch.operators.province_scores import DEFAULT_MIN_SAMPLES
from spatewatch.operators.spelling import fuzzy_match_names
from spatewatch.operators.spreading import find_duplicate_candidates
from spatewatch.operators.windows import DEFAULT_DAYS_BACK, DateWindow
from spatewatch.schemas import (
    METRICS,
    RAW_FIELDS,
    READING_VALUE_COLUMNS,
    require_columns,
)
from spatewatch.workspace import materialize

QUARANTINE_SCHEMA = {
    "row_id": "bigint",
    "source_path": "string",
    "reasons": "array<string>",
    "valid_reading": "boolean",
    **dict.fromkeys(RAW_FIELDS, "string"),
}

_NUMERIC_FIELDS = (*METRICS, "is_flood")

# Maps each rejection reason to its field. The first four reject a reading; the last two only exclude it from events.
_READING_REJECTION_REASONS = {
    "bad_date": "date",
    "bad_rainfall": "rainfall_mm",
    "bad_water_level": "water_level_m",
    "bad_flag": "is_flood",
}
_EVENT_REJECTION_REASONS = {
    **_READING_REJECTION_REASONS,
    "bad_humidity": "humidity_percent",
    "no_centroid": "province",
}


def build_quarantine_rows(observations: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return rows that fail event validation, with their raw values and all rejection ``reasons``."""
    reasons = [
        when(isnull(f"read_{field}"), reason)
        for reason, field in _EVENT_REJECTION_REASONS.items()
    ]
    return (
        _with_parsed_values(
            observations, centroids, list(_EVENT_REJECTION_REASONS.values())
        )
        .filter(_any_field_invalid(*_EVENT_REJECTION_REASONS.values()))
        .withColumn("reasons", split(concat_ws(",", *reasons), ","))
        .withColumn(
            "valid_reading", ~_any_field_invalid(*_READING_REJECTION_REASONS.values())
        )
        .select(*QUARANTINE_SCHEMA)
    )


def profile_field_quality(observations: DataFrame, centroids: DataFrame) -> DataFrame:
    """Count missing, invalid and valid values per source and required field, with min and max for numeric fields."""

    def profile_field(field: str) -> Column:
        missing = is_missing(field)
        value = col(f"read_{field}")
        numeric_value = value if field in _NUMERIC_FIELDS else lit(None).cast("double")
        missing_count = count_if(missing)
        readable_count = count(when(~missing, value))
        stats = {
            "field_name": lit(field),
            "missing_count": missing_count,
            "unreadable_count": count("*") - missing_count - readable_count,
            "readable_count": readable_count,
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
        }
        return struct(*alias_columns(stats))

    return (
        _with_parsed_values(observations, centroids, list(RAW_FIELDS))
        .groupBy("source_path")
        .agg(array(*map(profile_field, RAW_FIELDS)).alias("fields"))
        .select("source_path", inline("fields"))
    )


def find_unmatched_provinces(
    readings: DataFrame, centroids: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return province names missing from the centroid lookup, with reading counts and a suggested fuzzy match."""
    province_stats = readings.groupBy("province").agg(
        count("*").alias("reading_count"),
        F.sum("is_flood").alias("flood_events"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    unmatched = materialize(
        with_located_flag(province_stats, centroids)
        .filter("NOT is_located")
        .drop("is_located")
    )
    non_empty_names = unmatched.filter(~col("province").isin(NO_PROVINCE, ""))
    return unmatched.join(
        fuzzy_match_names(non_empty_names, centroids, max_edits), "province", "left"
    )


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return one row per reading that was delivered more than once.

    Counting distinct sources takes two shuffles, so unique readings are filtered out first.
    """
    candidates = find_duplicate_candidates(readings, READING_VALUE_COLUMNS, "row_id")
    groups = candidates.groupBy(*READING_VALUE_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"),
        count("*").alias("copies"),
        count_distinct("source_path").alias("source_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return groups.filter("copies > 1").select(
        "first_row_id",
        "observed_at",
        "province",
        "copies",
        "source_count",
        "first_received_at",
        "last_received_at",
    )


def compute_daily_coverage(
    readings: DataFrame,
    centroids: DataFrame,
    period: DateWindow,
    min_samples: int = DEFAULT_MIN_SAMPLES,
) -> DataFrame:
    """Compute reading counts and days since the last reading for each known province and day in ``period``.

    ``window_count`` is the number of readings in the default window of a run on that day.
    """
    reported = (
        filter_known_provinces(readings, centroids)
        .groupBy("province", "obs_date")
        .agg(
            count("*").alias("readings"),
            expr("bit_or(shiftleft(1, hour(observed_at))) AS hours"),
        )
    )
    dates = explode(sequence(lit(period.start), lit(period.end))).alias("obs_date")
    date_spine = centroids.select(
        "province", dates, lit(0).alias("readings"), lit(0).alias("hours")
    )
    daily_counts = (
        reported.unionByName(date_spine)
        .groupBy("province", "obs_date")
        .agg(
            F.sum("readings").alias("reading_count"),
            bit_count(bit_or("hours")).alias("hours_reported"),
        )
    )
    province_window = Window.partitionBy("province").orderBy(unix_date("obs_date"))
    window_count = F.sum("reading_count").over(
        province_window.rangeBetween(-DEFAULT_DAYS_BACK, 0)
    )
    last_reading_date = F.max(when(col("reading_count") > 0, col("obs_date"))).over(
        province_window
    )
    return daily_counts.withColumns(
        {
            "window_count": window_count,
            "enough_samples": window_count >= min_samples,
            "days_silent": datediff("obs_date", last_reading_date),
        }
    ).filter(period.holds(col("obs_date")))


def compute_metric_extremes(events: DataFrame) -> DataFrame:
    """Return each metric's min-max scaling bounds and the number of events at each bound.

    Aggregating by distinct value first gives both in a single pass over the events.
    """
    value_counts = (
        events.unpivot([], list(METRICS), "metric", "value")
        .dropna()
        .groupBy("metric", "value")
        .count()
    )
    extremes = value_counts.groupBy("metric").agg(
        F.sum("count").alias("total"),
        F.min(struct("value", "count")).alias("low"),
        F.max(struct("value", "count")).alias("high"),
    )
    metrics = events.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(METRICS))).alias("metric")
    )
    return metrics.join(extremes, "metric", "left").selectExpr(
        "metric",
        "coalesce(total, 0) AS value_count",
        "low.value AS min_value",
        "high.value AS max_value",
        "coalesce(low.count, 0) AS at_min",
        "coalesce(high.count, 0) AS at_max",
        f"coalesce(high.value - low.value < {MIN_SCALING_RANGE}, true) AS is_flat",
    )


def _with_parsed_values(
    observations: DataFrame, centroids: DataFrame, fields: list[str]
) -> DataFrame:
    """Add a parsed ``read_FIELD`` column (null if invalid) for each of ``fields``, keeping the raw columns."""
    require_columns(observations, RAW_FIELDS, "The dataset")
    parsers = {
        "date": local_time,
        "province": province_name,
        **dict.fromkeys(_NUMERIC_FIELDS, number),
    }
    parsed_columns = {f"read_{field}": parsers[field](field) for field in fields}
    flagged = with_located_flag(
        with_columns_once(observations, parsed_columns), centroids, "read_province"
    )
    return flagged.withColumn(
        "read_province", when(col("is_located"), col("read_province"))
    )


def _any_field_invalid(*fields: str) -> Column:
    return expr(" OR ".join(f"read_{field} IS NULL" for field in fields))
