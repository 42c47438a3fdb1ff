"""Intake and data quality: from delivered text to readings, and what is lost on the way."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.quality import (
    compute_daily_coverage,
    profile_field_quality,
    find_duplicate_readings,
    find_unmatched_provinces,
)
from spatewatch.plans.daily_totals import DailyTotalsTable
from spatewatch.plans.intake import ingest_csv_files, quarantine_invalid_rows
from spatewatch.queries.inputs import LAST_WEEK_START, MONTHLY_RUN, Inputs
from spatewatch.schemas import READING_SCHEMA
from spatewatch.sources.csv_files import check_csv_files
from spatewatch.workspace import make_temp_path


def observations_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings with typed columns."""
    return Inputs(spark, data_dir).readings.select("row_id", *READING_SCHEMA)


def observations_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that the batch job or event page would drop, with rejection reasons."""
    inputs = Inputs(spark, data_dir)
    return quarantine_invalid_rows(
        inputs.observations, inputs.centroids, make_temp_path(spark, "quarantine")
    ).read()


def observation_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and valid values per required field and source dataset."""
    inputs = Inputs(spark, data_dir)
    return profile_field_quality(inputs.observations, inputs.centroids)


def unlocated_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return province names that have no centroid, with dropped reading counts and suggested matches."""
    inputs = Inputs(spark, data_dir)
    return find_unmatched_provinces(inputs.readings, inputs.centroids)


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate readings, which inflate sample counts."""
    return find_duplicate_readings(Inputs(spark, data_dir).readings)


def province_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting gaps per province and day for the report month and the previous month."""
    inputs = Inputs(spark, data_dir)
    return compute_daily_coverage(
        inputs.readings,
        inputs.centroids,
        replace(MONTHLY_RUN.window, start=date(2025, 9, 1)),
    )


def csv_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each input CSV file is readable and has the required columns."""
    return check_csv_files(Inputs(spark, data_dir).table("csv_files"))


def csv_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files into one table of valid readings, parsing each with its own header."""
    files_df = Inputs(spark, data_dir).table("csv_files")
    output_dir = make_temp_path(spark, "inbox")
    return ingest_csv_files(
        files_df, f"{output_dir}/readings", f"{output_dir}/refused_files"
    ).read()


def daily_totals_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily province totals after merging all readings received in the last week, including late data."""
    observations_df = Inputs(spark, data_dir).observations
    is_recent = col("received_at") >= lit(LAST_WEEK_START).cast("timestamp_ntz")
    table = DailyTotalsTable(spark, make_temp_path(spark, "daily-totals"))
    table.merge(valid_readings(observations_df.filter(~is_recent)), "backlog")
    last_week_df = valid_readings(observations_df.filter(is_recent))
    table.merge(last_week_df, "last week")
    # Merges are idempotent: replaying a batch under the same name is a no-op.
    table.merge(last_week_df, "last week")
    return table.report("last week")
