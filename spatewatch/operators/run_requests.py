"""Batch scoring of run requests. Readings are aggregated to daily totals once and reused by all runs."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from spatewatch.functions.parsing import parse_iso_date
from spatewatch.operators.joins import compute_per_key_and_join, broadcast_if_small
from spatewatch.operators.province_scores import DEFAULT_MIN_SAMPLES, score_provinces
from spatewatch.operators.spreading import repartition_by_keys
from spatewatch.operators.totals import (
    DailyTotals,
    count_readings_per_day,
    merge_totals_aggs,
)
from spatewatch.operators.windows import (
    DEFAULT_DAYS_BACK,
    FALLBACK_DAYS_BACK,
    DateWindow,
    join_days_in_windows,
)
from spatewatch.schemas import PROVINCE_SCORE_SCHEMA
from spatewatch.workspace import materialize, create_report_df

_BYTES_PER_SALT_BUCKET = 2 * 1024 * 1024
_WINDOW_COLUMNS = ("window_start", "window_end")
_DATE_RANGE_COUNT_SCHEMA = {
    "first_day": "date",
    "last_day": "date",
    "readings": "bigint",
}


def resolve_effective_windows(
    requests_df: DataFrame, daily_counts: Mapping[date, int]
) -> DataFrame:
    """Add each request's ``status``, effective window and number of readings in that window.

    ``daily_counts`` is the result of ``count_readings_per_day``. The status is bad_date or reversed for
    invalid dates, as_asked if the requested window contains a reading, fallback if the latest week is
    used instead, and no_data if there are no readings at all.
    """
    counts_df = _with_requested_window(requests_df)
    for name, day in (
        ("before", date_sub("window_start", 1)),
        ("through", col("window_end")),
    ):
        counts_df = _with_running_total(counts_df, daily_counts, day, name)
    requested = {
        **{name: col(name) for name in _WINDOW_COLUMNS},
        "records_used": col("through") - col("before"),
    }
    status = when(requested["records_used"] > 0, "as_asked").otherwise(
        "fallback" if daily_counts else "no_data"
    )
    effective = {
        name: when(col("status") == "as_asked", value)
        for name, value in requested.items()
    }
    if daily_counts:
        latest_week = DateWindow.ending(max(daily_counts), FALLBACK_DAYS_BACK)
        fallback_count = sum(
            count for day, count in daily_counts.items() if day >= latest_week.start
        )
        for name, fallback_value in zip(
            requested, (latest_week.start, latest_week.end, fallback_count)
        ):
            effective[name] = effective[name].when(
                col("status") == "fallback", fallback_value
            )
    resolved_df = counts_df.withColumn("status", coalesce("fault", status)).withColumns(
        effective
    )
    return resolved_df.select(*requests_df.columns, "status", *effective)


def score_requests(
    requests_df: DataFrame, daily: DailyTotals, centroids_df: DataFrame
) -> DataFrame:
    """Return province scores for each request. Requests that resolve to the same settings are scored once."""
    run_keys = (*_WINDOW_COLUMNS, "min_samples")
    min_samples = greatest(coalesce("min_samples", lit(DEFAULT_MIN_SAMPLES)), lit(1))
    windows_df = resolve_effective_windows(
        requests_df, count_readings_per_day(daily.rows, count="sample_count")
    )
    runs_df = windows_df.select(
        "request_id", *_WINDOW_COLUMNS, min_samples.alias("min_samples")
    ).dropna()

    def score_distinct_runs(distinct_runs_df: DataFrame) -> DataFrame:
        return score_runs(distinct_runs_df, run_keys, daily, centroids_df).select(
            *run_keys, *PROVINCE_SCORE_SCHEMA
        )

    return compute_per_key_and_join(
        runs_df, run_keys, score_distinct_runs, "request_id", "inner"
    ).select("request_id", *PROVINCE_SCORE_SCHEMA)


def score_runs(
    runs_df: DataFrame, keys: Sequence[str], daily: DailyTotals, centroids_df: DataFrame
) -> DataFrame:
    """Score the provinces separately for each row of ``runs_df``.

    A run has a ``window_start`` and a ``window_end``; ``keys`` identify it and include ``min_samples``.
    Most province names are rare misspellings. Names below ``min_samples`` overall cannot reach it in
    any window, so they are filtered out before aggregation.
    """
    daily_df = daily.rows.withColumn(
        "in_all", F.sum("sample_count").over(Window.partitionBy("province"))
    )
    num_salts = daily.size // _BYTES_PER_SALT_BUCKET + 1
    joined_df = join_days_in_windows(
        repartition_by_keys(runs_df, keys),
        broadcast_if_small(daily_df, daily.size),
        daily.span,
        num_salts,
    )
    totals_df = (
        joined_df.filter("in_all >= min_samples")
        .groupBy(*keys, "province")
        .agg(*merge_totals_aggs())
    )
    eligible_df = materialize(totals_df.filter("sample_count >= min_samples"))
    return score_provinces(eligible_df, centroids_df, col("min_samples"), keys)


def _with_requested_window(requests_df: DataFrame) -> DataFrame:
    """Add the requested window bounds and, if the dates are invalid, an error code in ``fault``."""
    has_dates = (col("start_date") != "") & (col("end_date") != "")
    start = parse_iso_date(col("start_date"))
    end = parse_iso_date(col("end_date"))
    return requests_df.withColumns(
        {
            "fault": when(has_dates & (start.isNull() | end.isNull()), "bad_date").when(
                start > end, "reversed"
            ),
            "window_start": when(start <= end, start).otherwise(
                date_sub("run_date", DEFAULT_DAYS_BACK)
            ),
            "window_end": when(start <= end, end).otherwise(col("run_date")),
        }
    )


def _with_running_total(
    df: DataFrame, daily_counts: Mapping[date, int], day: Column, output_col: str
) -> DataFrame:
    """Add the cumulative reading count through ``day``, so any window's count is the difference of two lookups.

    The calendar of running totals is always broadcast: it has at most 213,301 rows of two numbers.
    """
    if not daily_counts:
        return df.withColumn(output_col, lit(0).cast("bigint"))
    start_dates = list(daily_counts)
    end_dates = [
        next_start - timedelta(days=1) for next_start in start_dates[1:]
    ] + start_dates[-1:]
    date_ranges = [
        dict(zip(_DATE_RANGE_COUNT_SCHEMA, values))
        for values in zip(start_dates, end_dates, accumulate(daily_counts.values()))
    ]
    calendar_df = create_report_df(
        df.sparkSession, date_ranges, _DATE_RANGE_COUNT_SCHEMA
    ).select(
        explode(sequence("first_day", "last_day")).alias("day"),
        col("readings").alias(output_col),
    )
    keyed_df = df.withColumn("day", least(day, lit(end_dates[-1])))
    return (
        keyed_df.join(broadcast(calendar_df), "day", "left")
        .fillna(0, [output_col])
        .drop("day")
    )
