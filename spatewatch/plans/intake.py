"""Data ingestion: append typed readings to one table and rejected input to another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spatewatch.functions.parsing import file_name
from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.quality import QUARANTINE_SCHEMA, build_quarantine_rows
from spatewatch.schemas import READING_SCHEMA
from spatewatch.sinks.tables import AppendTable
from spatewatch.sources.csv_files import FILE_REPORT_SCHEMA, split_csv_files_by_validity

CSV_READING_SCHEMA = {
    "path": "string",
    "record_no": "bigint",
    "source_dataset": "string",
    **READING_SCHEMA,
}


def rejected_files_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, FILE_REPORT_SCHEMA)


def accept_csv_files(
    files: DataFrame, rejected_table: AppendTable, delivery: str | None = None
) -> DataFrame:
    """Return the raw records of valid files, and log invalid files to ``rejected_table`` with the reason."""
    result = split_csv_files_by_validity(files)
    rejected_table.append(result.refused, delivery)
    return result.records


def ingest_csv_files(
    files: DataFrame,
    readings_path: str,
    rejected_path: str,
    delivery: str | None = None,
) -> AppendTable:
    """Append the valid readings from CSV files to a table. Idempotent when a ``delivery`` ID is given."""
    spark = files.sparkSession
    records = accept_csv_files(
        files, rejected_files_table(spark, rejected_path), delivery
    )
    readings_table = AppendTable(
        spark, readings_path, CSV_READING_SCHEMA, by_date="obs_date"
    )
    readings_table.append(
        valid_readings(records).withColumn("source_dataset", file_name(col("path"))),
        delivery,
    )
    return readings_table


def quarantine_invalid_rows(
    observations: DataFrame,
    centroids: DataFrame,
    path: str,
    delivery: str | None = None,
) -> AppendTable:
    """Append the rows that jobs would drop to a quarantine table. Idempotent when a ``delivery`` ID is given."""
    table = AppendTable(observations.sparkSession, path, QUARANTINE_SCHEMA)
    table.append(build_quarantine_rows(observations, centroids), delivery)
    return table
