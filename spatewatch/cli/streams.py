"""Streaming job registry. Each job monitors ``folder`` and writes its tables under ``output``."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spatewatch.plans.intake import rejected_files_table
from spatewatch.schemas import OBSERVATION_SCHEMA, STORED_RISK_SCHEMA
from spatewatch.sources.centroids import read_centroids
from spatewatch.sources.datasets import (
    CSV_GLOB,
    read_skipped_text_files,
    read_observations,
    stream_text_files,
)
from spatewatch.streaming import intake, monitoring
from spatewatch.streaming.runtime import StreamRun, read_parquet_stream


def validate(spark: SparkSession, options: Namespace, run: StreamRun) -> StreamingQuery:
    """Validate incoming observations and route them to the clean or quarantine table."""
    clean_table = intake.clean_readings_table(spark, f"{options.output}/clean")
    quarantine_table = intake.invalid_rows_table(spark, f"{options.output}/quarantine")
    return intake.split_valid_from_invalid(
        _read_observation_stream(spark, options), clean_table, quarantine_table, run
    )


def dedup(spark: SparkSession, options: Namespace, run: StreamRun) -> StreamingQuery:
    """Deduplicate incoming readings."""
    table = intake.get_deduplicated_readings_table(spark, f"{options.output}/readings")
    return intake.deduplicate_readings(
        _read_observation_stream(spark, options), table, run
    )


def inbox(spark: SparkSession, options: Namespace, run: StreamRun) -> StreamingQuery:
    """Aggregate incoming CSV files by province. Empty files and files named _* are ingested at each startup."""
    totals_table = intake.get_file_totals_table(spark, f"{options.output}/totals")
    rejected_table = rejected_files_table(spark, f"{options.output}/refused_files")
    intake.aggregate_skipped_files(
        read_skipped_text_files(spark, options.folder, CSV_GLOB),
        totals_table,
        rejected_table,
    )
    return intake.aggregate_csv_files(
        stream_text_files(spark, options.folder, CSV_GLOB),
        totals_table,
        rejected_table,
        run,
    )


def scores(spark: SparkSession, options: Namespace, run: StreamRun) -> StreamingQuery:
    """Maintain province scores over a rolling window of the latest seven days."""
    scores_table = monitoring.get_live_scores_table(spark, f"{options.output}/scores")
    totals_table = monitoring.get_week_totals_table(
        spark, f"{options.output}/week_totals"
    )
    centroids = read_centroids(spark, options.centroids)
    return monitoring.publish_live_scores(
        _read_observation_stream(spark, options),
        centroids,
        totals_table,
        scores_table,
        run,
        options.min_samples,
    )


def hours(spark: SparkSession, options: Namespace, run: StreamRun) -> StreamingQuery:
    """Upsert hourly totals per province."""
    table = monitoring.get_hourly_totals_table(spark, f"{options.output}/hours")
    return monitoring.upsert_hourly_totals(
        _read_observation_stream(spark, options),
        read_centroids(spark, options.centroids),
        table,
        run,
    )


def alerts(spark: SparkSession, options: Namespace, run: StreamRun) -> StreamingQuery:
    """Append an alert for each high-risk event."""
    if options.since is None:
        raise ValueError("Alerts need --since")
    history_df = read_observations(spark, options.folder)
    centroids = read_centroids(spark, options.centroids)
    scale = monitoring.get_or_create_event_scale(
        history_df, centroids, options.since, f"{options.output}/bounds"
    )
    path = f"{options.output}/alerts"
    return monitoring.publish_alerts(
        _read_observation_stream(spark, options),
        centroids,
        scale,
        options.since,
        path,
        run,
    )


def episodes(spark: SparkSession, options: Namespace, run: StreamRun) -> StreamingQuery:
    """Group flood reports into episodes."""
    table = monitoring.get_episodes_table(spark, f"{options.output}/episodes")
    return monitoring.merge_flood_episodes(
        _read_observation_stream(spark, options),
        read_centroids(spark, options.centroids),
        table,
        run,
    )


def current(spark: SparkSession, options: Namespace, run: StreamRun) -> StreamingQuery:
    """Stream from a risk table and upsert its current records into the output table."""
    table = monitoring.get_current_records_table(spark, f"{options.output}/current")
    return monitoring.upsert_current_records(
        read_parquet_stream(spark, options.folder, STORED_RISK_SCHEMA), table, run
    )


def _read_observation_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_parquet_stream(spark, options.folder, OBSERVATION_SCHEMA)


STREAM_JOBS = {
    job.__name__: job
    for job in (validate, dedup, inbox, scores, hours, alerts, episodes, current)
}
