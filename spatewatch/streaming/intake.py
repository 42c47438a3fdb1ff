"""Streaming ingestion: validate, deduplicate and aggregate incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from spatewatch.operators.cleaning import is_valid, parse_observations, valid_readings
from spatewatch.operators.joins import unseen_rows
from spatewatch.operators.totals import (
    TOTALS_SCHEMA,
    reading_totals_aggs,
    merge_totals_aggs,
)
from spatewatch.plans.intake import accept_csv_files
from spatewatch.schemas import OBSERVATION_SCHEMA, READING_SCHEMA
from spatewatch.sinks.hourly_table import HourlyTable, materialize_with_hour_stats
from spatewatch.sinks.tables import AppendTable, VersionedTable
from spatewatch.streaming.runtime import StreamRun

LANDED_READING_SCHEMA = {
    "row_id": "bigint",
    **READING_SCHEMA,
    "remark": "string",
    "source_path": "string",
    "received_at": "timestamp_ntz",
}
FILE_TOTALS_SCHEMA = {"province": "string", "file_count": "bigint", **TOTALS_SCHEMA}

# A stored reading expands about 12x in the shuffle buffer, which holds an entire input split.
_STORED_SPLIT_BYTES = 16 * 1024 * 1024


def clean_readings_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, LANDED_READING_SCHEMA, by_date="obs_date")


def invalid_rows_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, OBSERVATION_SCHEMA)


def get_deduplicated_readings_table(spark: SparkSession, path: str) -> HourlyTable:
    return HourlyTable(spark, path, READING_SCHEMA)


def get_file_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, FILE_TOTALS_SCHEMA)


def split_valid_from_invalid(
    stream_df: DataFrame,
    clean_table: AppendTable,
    invalid_table: AppendTable,
    run_config: StreamRun,
) -> StreamingQuery:
    """Route each row to exactly one table: parsed to ``clean_table`` if valid, otherwise raw to ``invalid_table``."""

    def write_batch(batch_df: DataFrame, change_id: str) -> None:
        parsed_df = parse_observations(
            batch_df.withColumn("raw", struct(*invalid_table.layout))
        )
        clean_table.append(parsed_df.filter(is_valid()), change_id)
        invalid_table.append(parsed_df.filter(~is_valid()).select("raw.*"), change_id)

    return run_config.each_batch(stream_df, write_batch)


def deduplicate_readings(
    stream_df: DataFrame, table: HourlyTable, run_config: StreamRun
) -> StreamingQuery:
    """Append only the first occurrence of each reading.

    Duplicates can arrive arbitrarily late, so a state store would have to hold every reading ever seen.
    The output table already holds them, so each micro-batch is compared with only the hours it covers.
    """

    def write_batch(batch_df: DataFrame, change_id: str) -> None:
        incoming_df, hours, row_count = materialize_with_hour_stats(
            valid_readings(batch_df).select(*READING_SCHEMA)
        )
        # Each streaming query has its own session, so this setting does not affect other jobs.
        batch_df.sparkSession.conf.set(
            "spark.sql.files.maxPartitionBytes", _STORED_SPLIT_BYTES
        )
        existing_df = HourlyTable(
            batch_df.sparkSession, table.path, table.layout
        ).read_hours(hours)
        table.append(
            unseen_rows(incoming_df, row_count, existing_df),
            change_id,
            hours,
            dealt=True,
        )

    return run_config.each_batch(stream_df, write_batch)


def aggregate_csv_files(
    files_df: DataFrame,
    totals_table: VersionedTable,
    refused: AppendTable,
    run_config: StreamRun,
) -> StreamingQuery:
    """Add readings from incoming CSV files to running totals per province, and report rejected files."""
    return run_config.each_batch(
        files_df,
        lambda batch_df, change_id: _add_to_totals(
            batch_df, totals_table, refused, change_id
        ),
    )


def aggregate_skipped_files(
    files_df: DataFrame, totals_table: VersionedTable, refused: AppendTable
) -> None:
    """Batch version of ``aggregate_csv_files`` for the few files that file streams skip. Idempotent per path."""
    for (path,) in files_df.select("path").collect():
        _add_to_totals(
            files_df.filter(col("path") == path), totals_table, refused, path
        )


def _add_to_totals(
    files_df: DataFrame,
    totals_table: VersionedTable,
    refused: AppendTable,
    change_id: str,
) -> None:
    if totals_table.has_change(change_id):
        return
    readings_df = valid_readings(accept_csv_files(files_df, refused, change_id))
    file_totals_df = (
        readings_df.groupBy("province", "path")
        .agg(*reading_totals_aggs())
        .withColumn("file_count", lit(1))
    )
    by_province = (
        totals_table.read().unionByName(file_totals_df.drop("path")).groupBy("province")
    )
    totals_table.replace(
        by_province.agg(F.sum("file_count").alias("file_count"), *merge_totals_aggs()),
        change_id,
    )
