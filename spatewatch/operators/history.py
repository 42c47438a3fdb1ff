"""Queries over the append-only risk table, which has no primary key or constraints."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spatewatch.functions.geo import LAT_LIMITS, LON_LIMITS
from spatewatch.functions.numeric import finite
from spatewatch.functions.times import as_utc
from spatewatch.operators.locating import with_located_flag
from spatewatch.operators.ranking import is_high_risk
from spatewatch.operators.timelines import with_preceding
from spatewatch.schemas import (
    PAGE_PROPERTIES,
    POINT_SCHEMA,
    RISK_PROPERTIES_SCHEMA,
    RISK_RECORD_SCHEMA,
    STORED_RISK_SCHEMA,
    MissingColumnsError,
)

DEFAULT_LOOKBACK_DAYS = 90

# Rows with the same values for these keys are versions of one record, written by reruns of a window.
RECORD_KEYS = ("source_dataset", "province", "event_start", "event_end")

# Composite key for one province's row in one run.
RUN_ROW_KEYS = ("source_dataset", "province", "detected_at")

_RATE_TOLERANCE = 1e-9
_RECENCY_ORDER_COLUMNS = ("detected_at", "event_end", "risk_score")


def from_stored_records(stored: DataFrame) -> DataFrame:
    """Flatten ``geometry`` into ``lon`` and ``lat``, and replace NaN and infinite values with null.

    Missing columns are filled with null if the province page does not need them or the source is empty.
    Top-level ``lon`` and ``lat`` columns, as in a compacted table, are accepted in place of ``geometry``.
    """
    if "geometry" not in stored.columns and set(POINT_SCHEMA) <= set(stored.columns):
        stored = stored.withColumn("geometry", struct(*POINT_SCHEMA))
    missing = {
        name: dtype
        for name, dtype in STORED_RISK_SCHEMA.items()
        if name not in stored.columns
    }
    missing_required = missing.keys() & {*PAGE_PROPERTIES, "geometry"}
    if missing_required and not stored.isEmpty():
        raise MissingColumnsError("The risk source", missing_required)
    if missing:
        stored = stored.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in missing.items()}
        )
    values = {
        name: col(f"geometry.{name}" if name in POINT_SCHEMA else name)
        for name in RISK_RECORD_SCHEMA
    }
    return stored.select(
        *(
            finite(value).alias(name) if RISK_RECORD_SCHEMA[name] == "double" else value
            for name, value in values.items()
        )
    )


def to_stored_records(records: DataFrame) -> DataFrame:
    """Nest ``lon`` and ``lat`` in a ``geometry`` struct, reversing ``from_stored_records``."""
    geometry = when(isnotnull("lon") | isnotnull("lat"), struct("lon", "lat"))
    return records.select(*RISK_PROPERTIES_SCHEMA, geometry.alias("geometry"))


def lookback_start(now: datetime, days: int = DEFAULT_LOOKBACK_DAYS) -> datetime:
    return as_utc(now) - timedelta(days=days)


def filter_by_lookback(
    records: DataFrame, now: datetime, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows detected no more than ``days`` before ``now``. The predicate is pushed down to the scan."""
    return records.filter(col("detected_at") >= lookback_start(now, days))


def get_latest_records(
    records: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return the latest record for each value of ``keys``, optionally with the group's row count as ``count_as``.

    Ties are broken by the later ``event_end``, the higher score and then the remaining columns, with
    nulls lowest, so the result is independent of row order. Using an aggregate instead of a window
    means each task shuffles only one row per key, and also supports streaming DataFrames.
    """
    sort_columns = [
        name
        for name in dict.fromkeys((*_RECENCY_ORDER_COLUMNS, *RISK_RECORD_SCHEMA))
        if name not in keys
    ]
    count_columns = [count_as] if count_as else []
    latest = records.groupBy(*keys).agg(
        F.max(struct(*sort_columns)).alias("winner"),
        *map(count("*").alias, count_columns),
    )
    columns = dict.fromkeys((*RISK_RECORD_SCHEMA, *keys))
    return latest.select(
        *(name if name in keys else f"winner.{name}" for name in columns),
        *count_columns,
    )


def compute_score_changes(records: DataFrame) -> DataFrame:
    """Compare each run's score with the previous one for the same dataset and province, and add an ``alert`` status."""
    scores = (
        records.dropna(subset=[*RUN_ROW_KEYS, "risk_score"])
        .groupBy(*RUN_ROW_KEYS)
        .agg(F.max("risk_score").alias("risk_score"))
    )
    is_high = is_high_risk("risk_score")
    was_high = coalesce(is_high_risk("preceding.risk_score"), lit(False))
    return with_preceding(
        scores, ["source_dataset", "province"], "detected_at", "risk_score"
    ).select(
        *RUN_ROW_KEYS,
        "risk_score",
        col("preceding.detected_at").alias("previous_at"),
        col("preceding.risk_score").alias("previous_score"),
        (col("risk_score") - col("preceding.risk_score")).alias("score_change"),
        when(is_high == was_high, "none")
        .when(is_high, "raised")
        .otherwise("cleared")
        .alias("alert"),
    )


def audit_records(records: DataFrame, centroids: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check. All checks run in a single pass."""
    counts_valid_sql = (
        "coalesce(sample_count >= 1 AND flood_events BETWEEN 0 AND sample_count, false)"
    )
    rate_valid_sql = f"coalesce(abs(flood_rate - try_divide(flood_events, sample_count)) <= {_RATE_TOLERANCE}, false)"
    is_in_bounds = col("lon").between(*LON_LIMITS) & col("lat").between(*LAT_LIMITS)
    failure_conditions = {
        "no_province": isnull("province"),
        "unknown_province": expr("province IS NOT NULL AND NOT is_located"),
        "no_time": isnull("detected_at"),
        "no_score": isnull("risk_score"),
        "score_range": expr("risk_score NOT BETWEEN 0 AND 1"),
        "bad_counts": expr(f"NOT {counts_valid_sql}"),
        "bad_rate": expr(f"{counts_valid_sql} AND NOT {rate_valid_sql}"),
        "bad_window": expr("coalesce(event_start > event_end, true)"),
        "bad_geometry": coalesce(~is_in_bounds, lit(True)),
    }
    counts = with_located_flag(records, centroids).agg(
        count("*").alias("total_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    checks = counts.unpivot(
        "total_rows", list(failure_conditions), "check_name", "failing_rows"
    )
    return checks.select("check_name", "failing_rows", "total_rows")
