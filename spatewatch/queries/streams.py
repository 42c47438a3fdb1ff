"""Queries that replay stored tables through the streaming jobs until all input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, to_date

from spatewatch.operators.cleaning import is_late
from spatewatch.operators.totals import with_means
from spatewatch.plans.intake import rejected_files_table
from spatewatch.queries.inputs import MONTHLY_RUN, Inputs
from spatewatch.schemas import (
    MEAN_COLUMNS,
    OBSERVATION_SCHEMA,
    RAW_FIELDS,
    READING_VALUE_COLUMNS,
    STORED_RISK_SCHEMA,
    TEXT_FILE_SCHEMA,
    SchemaSpec,
    to_ddl,
)
from spatewatch.streaming import intake, monitoring
from spatewatch.streaming.runtime import StreamRun, replay_table
from spatewatch.workspace import make_temp_path

REPLAY_BATCHES = 3


def stream_observation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into clean and quarantine tables, and count their rows per source and arrival date."""
    stream_df, output_dir, run_config = _prepare_replay(
        spark, data_dir, "observations", OBSERVATION_SCHEMA
    )
    clean_table = intake.clean_readings_table(spark, f"{output_dir}/clean")
    quarantine_table = intake.invalid_rows_table(spark, f"{output_dir}/quarantine")
    intake.split_valid_from_invalid(
        stream_df, clean_table, quarantine_table, run_config
    ).awaitTermination()
    combined_df = clean_table.read().unionByName(
        quarantine_table.read().select("source_path", "received_at"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(
        "source_path", to_date("received_at").alias("received_date")
    ).agg(
        count("observed_at").alias("clean_rows"),
        count_if(isnull("observed_at")).alias("quarantined_rows"),
        count_if(is_late()).alias("late_rows"),
        count_if(col("is_flood") == 1).alias("flood_events"),
    )


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings in the stream."""
    stream_df, output_dir, run_config = _prepare_replay(
        spark, data_dir, "observations", _raw_fields_schema()
    )
    table = intake.get_deduplicated_readings_table(spark, f"{output_dir}/readings")
    intake.deduplicate_readings(stream_df, table, run_config).awaitTermination()
    return table.read().select(*READING_VALUE_COLUMNS)


def stream_csv_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per province from incoming CSV files."""
    files_df, output_dir, run_config = _prepare_replay(
        spark, data_dir, "csv_files", TEXT_FILE_SCHEMA
    )
    totals_table = intake.get_file_totals_table(spark, f"{output_dir}/totals")
    intake.aggregate_csv_files(
        files_df,
        totals_table,
        rejected_files_table(spark, f"{output_dir}/refused_files"),
        run_config,
    ).awaitTermination()
    return with_means(totals_table.read()).select(
        "province",
        "file_count",
        "sample_count",
        "flood_events",
        *MEAN_COLUMNS,
        "event_start",
        "event_end",
    )


def stream_province_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update province scores for the latest seven days as readings arrive."""
    stream_df, output_dir, run_config = _prepare_replay(
        spark, data_dir, "observations", _raw_fields_schema()
    )
    scores_table = monitoring.get_live_scores_table(spark, f"{output_dir}/scores")
    week_totals_table = monitoring.get_week_totals_table(
        spark, f"{output_dir}/week_totals"
    )
    monitoring.publish_live_scores(
        stream_df,
        Inputs(spark, data_dir).centroids,
        week_totals_table,
        scores_table,
        run_config,
    ).awaitTermination()
    return scores_table.read()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals per province, with a separate count of readings more than two days late."""
    stream_df, output_dir, run_config = _prepare_replay(
        spark, data_dir, "observations", _raw_fields_schema("received_at")
    )
    table = monitoring.get_hourly_totals_table(spark, f"{output_dir}/hours")
    monitoring.upsert_hourly_totals(
        stream_df, Inputs(spark, data_dir).centroids, table, run_config
    ).awaitTermination()
    return table.read().select(*monitoring.HOURLY_TOTALS_SCHEMA)


def stream_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each high-risk event from the report month onward, using earlier data as the baseline."""
    inputs = Inputs(spark, data_dir)
    start_date = MONTHLY_RUN.start_date
    stream_df, output_dir, run_config = _prepare_replay(
        spark, data_dir, "observations", _raw_fields_schema("row_id")
    )
    scale = monitoring.get_or_create_event_scale(
        inputs.observations, inputs.centroids, start_date, f"{output_dir}/bounds"
    )
    monitoring.publish_alerts(
        stream_df,
        inputs.centroids,
        scale,
        start_date,
        f"{output_dir}/alerts",
        run_config,
    ).awaitTermination()
    return spark.read.schema(to_ddl(monitoring.ALERT_SCHEMA)).parquet(
        f"{output_dir}/alerts"
    )


def stream_flood_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each province's flood reports into episodes, splitting on gaps of more than six hours."""
    stream_df, output_dir, run_config = _prepare_replay(
        spark, data_dir, "observations", _raw_fields_schema()
    )
    table = monitoring.get_episodes_table(spark, f"{output_dir}/episodes")
    monitoring.merge_flood_episodes(
        stream_df, Inputs(spark, data_dir).centroids, table, run_config
    ).awaitTermination()
    return table.read().drop("month")


def stream_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per source dataset and province from the stream of risk table appends."""
    appends_df, output_dir, run_config = _prepare_replay(
        spark, data_dir, "risk_history", STORED_RISK_SCHEMA
    )
    table = monitoring.get_current_records_table(spark, f"{output_dir}/current")
    monitoring.upsert_current_records(appends_df, table, run_config).awaitTermination()
    return table.read()


def _raw_fields_schema(*extra_columns: str) -> SchemaSpec:
    return {name: OBSERVATION_SCHEMA[name] for name in (*RAW_FIELDS, *extra_columns)}


def _prepare_replay(
    spark: SparkSession, data_dir: str, name: str, layout: SchemaSpec
) -> tuple[DataFrame, str, StreamRun]:
    """Return an input table as a stream, a new output directory, and a run config that checkpoints there."""
    stream_df = replay_table(
        spark, Inputs(spark, data_dir).path(name), layout, REPLAY_BATCHES
    )
    output_dir = make_temp_path(spark, "stream")
    return stream_df, output_dir, StreamRun(f"{output_dir}/checkpoint")
