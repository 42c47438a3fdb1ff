"""Continuous monitoring: live scores, hourly totals, alerts and flood episodes.

Readings are processed no matter how late they arrive, so no job uses a watermark. State still
stays small because it holds aggregates per province and time period, never individual readings.
All table writes are idempotent, so they are safe to retry after a restart.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    hour,
    lit,
    make_dt_interval,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from spatewatch.functions.times import hour_start
from spatewatch.operators.cleaning import is_late, valid_readings
from spatewatch.operators.episodes import (
    EPISODE_SCHEMA,
    EPISODE_GAP_HOURS,
    merge_flood_spans,
    build_flood_spans,
)
from spatewatch.operators.events import (
    BOUNDS_SCHEMA,
    EVENT_SCHEMA,
    EventScale,
    extract_events,
    metric_bounds_aggs,
)
from spatewatch.operators.history import (
    RUN_ROW_KEYS,
    get_latest_records,
    from_stored_records,
)
from spatewatch.operators.locating import filter_known_provinces
from spatewatch.operators.province_scores import DEFAULT_MIN_SAMPLES, score_provinces
from spatewatch.operators.ranking import is_high_risk
from spatewatch.operators.totals import (
    TOTALS_SCHEMA,
    DailyTotals,
    reading_totals_aggs,
    merge_totals_aggs,
)
from spatewatch.operators.windows import DateWindow
from spatewatch.schemas import POINT_SCHEMA, PROVINCE_SCORE_SCHEMA, RISK_RECORD_SCHEMA
from spatewatch.sinks.tables import VersionedTable
from spatewatch.streaming.runtime import StreamRun
from spatewatch.workspace import materialize, materialize_with_metrics

LIVE_SCORE_SCHEMA = {
    **PROVINCE_SCORE_SCHEMA,
    **POINT_SCHEMA,
    "window_start": "date",
    "window_end": "date",
}
HOURLY_TOTALS_SCHEMA = {
    "province": "string",
    "hour_start": "timestamp_ntz",
    "sample_count": "bigint",
    "flood_events": "bigint",
    "rainfall_mm_mean": "double",
    "water_level_m_max": "double",
    "late_count": "bigint",
}
ALERT_SCHEMA = {
    name: EVENT_SCHEMA[name]
    for name in (
        "row_id",
        "observed_at",
        "province",
        "rainfall_mm",
        "water_level_m",
        "is_flood",
        "event_risk_score",
    )
}
_DAY_KEY_SCHEMA = {"province": "string", "obs_date": "date"}


def get_week_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, {**_DAY_KEY_SCHEMA, **TOTALS_SCHEMA})


def get_live_scores_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, LIVE_SCORE_SCHEMA)


def get_hourly_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, {**HOURLY_TOTALS_SCHEMA, "month": "date"}, by_date="month"
    )


def get_episodes_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, {**EPISODE_SCHEMA, "month": "date"}, by_date="month"
    )


def get_current_records_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, {**RISK_RECORD_SCHEMA, "rows_seen": "bigint"})


def publish_live_scores(
    stream_df: DataFrame,
    centroids: DataFrame,
    week_totals_table: VersionedTable,
    scores_table: VersionedTable,
    run_config: StreamRun,
    min_samples: int = DEFAULT_MIN_SAMPLES,
) -> StreamingQuery:
    """Overwrite ``scores_table`` after each micro-batch with province scores for the latest seven days.

    The window only moves forward, so days that fall outside it are dropped from ``week_totals_table``.
    """

    def write_batch(batch_df: DataFrame, change_id: str) -> None:
        if week_totals_table.has_change(change_id):
            return
        batch_totals = (
            valid_readings(batch_df)
            .groupBy(*_DAY_KEY_SCHEMA)
            .agg(*reading_totals_aggs())
        )
        merged = (
            week_totals_table.read()
            .unionByName(batch_totals)
            .groupBy(*_DAY_KEY_SCHEMA)
            .agg(*merge_totals_aggs())
        )
        daily_totals = DailyTotals.of_totals(merged)
        if week := daily_totals.newest_week:
            scored = score_provinces(
                daily_totals.per_province(week), centroids, min_samples
            )
            scores_table.replace(
                scored.withColumns(
                    {"window_start": lit(week.start), "window_end": lit(week.end)}
                )
            )
            # Write the totals last, because their commit marks the batch as processed.
            week_totals_table.replace(
                daily_totals.rows.filter(week.holds(col("obs_date"))), change_id
            )

    return run_config.each_batch(stream_df, write_batch)


def upsert_hourly_totals(
    stream_df: DataFrame,
    centroids: DataFrame,
    table: VersionedTable,
    run_config: StreamRun,
) -> StreamingQuery:
    """Upsert the hourly totals changed by each micro-batch. Late readings only contribute to ``late_count``."""
    totals = (
        filter_known_provinces(valid_readings(stream_df), centroids)
        .withColumn("is_late", is_late())
        .groupBy("province", "obs_date", hour("observed_at").alias("hour"))
        .agg(
            expr("count_if(NOT is_late) AS sample_count"),
            expr("count_if(NOT is_late AND is_flood = 1) AS flood_events"),
            expr("avg(if(is_late, NULL, rainfall_mm)) AS rainfall_mm_mean"),
            expr("max(if(is_late, NULL, water_level_m)) AS water_level_m_max"),
            expr("count_if(is_late) AS late_count"),
        )
        .withColumn("hour_start", hour_start(col("obs_date"), col("hour")))
        .withColumn("month", trunc("obs_date", "month"))
    )
    return run_config.each_batch(
        totals,
        lambda updates, _: table.upsert(updates, ["province", "hour_start"]),
        "update",
    )


def get_or_create_event_scale(
    history: DataFrame, centroids: DataFrame, cutoff_date: date, path: str
) -> EventScale:
    """Return the metric bounds of events before ``cutoff_date``, persisted on first use to survive restarts."""
    table = VersionedTable(
        history.sparkSession, f"{path}/before-{cutoff_date}", BOUNDS_SCHEMA
    )
    if not table.has_change("fixed"):
        history_window = DateWindow(date.min, cutoff_date - timedelta(days=1))
        table.replace(
            extract_events(history, centroids, history_window).agg(
                *metric_bounds_aggs()
            ),
            "fixed",
        )
    return EventScale(table.read().first().asDict())


def publish_alerts(
    stream_df: DataFrame,
    centroids: DataFrame,
    scale: EventScale,
    start_date: date,
    path: str,
    run_config: StreamRun,
) -> StreamingQuery:
    """Append each high-risk event on or after ``start_date`` to the Parquet table at ``path``, exactly once."""
    events = scale.apply(
        extract_events(stream_df, centroids, DateWindow(start_date, date.max))
    )
    return (
        run_config.writer(
            events.filter(is_high_risk("event_risk_score")).select(*ALERT_SCHEMA)
        )
        .format("parquet")
        .start(path)
    )


def merge_flood_episodes(
    stream_df: DataFrame,
    centroids: DataFrame,
    table: VersionedTable,
    run_config: StreamRun,
    gap_hours: int = EPISODE_GAP_HOURS,
) -> StreamingQuery:
    """Merge each micro-batch into the stored episodes (sessions of flood reports at most ``gap_hours`` apart).

    Episodes are partitioned by end month. Partitions too old to merge with the batch are pruned
    on read, and only partitions with a changed episode are rewritten.
    """

    def write_batch(batch_df: DataFrame, change_id: str) -> None:
        if table.has_change(change_id):
            return
        spans = build_flood_spans(
            filter_known_provinces(valid_readings(batch_df), centroids), gap_hours
        )
        lookback_date = (
            F.min("started_at") - make_dt_interval(hours=lit(gap_hours))
        ).cast("date")
        batch_spans, metrics = materialize_with_metrics(
            spans, since=trunc(lookback_date, "month")
        )
        if metrics["since"] is None:
            return
        existing = table.read(
            month for month in table.days() if month >= metrics["since"]
        )
        episodes = merge_flood_spans(
            existing.drop("month").unionByName(batch_spans), gap_hours
        )
        merged = materialize(
            episodes.withColumn("month", trunc(col("ended_at").cast("date"), "month"))
        )
        changed = (
            existing.unionByName(merged)
            .groupBy(*existing.columns)
            .count()
            .filter("count = 1")
        )
        changed_months = changed.agg(collect_set("month")).first()[0]
        table.replace_days(
            merged.filter(col("month").isin(changed_months)), changed_months, change_id
        )

    return run_config.each_batch(stream_df, write_batch)


def upsert_current_records(
    stream_df: DataFrame, table: VersionedTable, run_config: StreamRun
) -> StreamingQuery:
    """Stream rows appended to the risk table and upsert the latest record for each dataset and province."""
    keys = ["source_dataset", "province"]
    latest_records = get_latest_records(
        from_stored_records(stream_df).dropna(subset=list(RUN_ROW_KEYS)),
        keys,
        count_as="rows_seen",
    )
    return run_config.each_batch(
        latest_records, lambda updates, _: table.upsert(updates, keys), "update"
    )
