"""The batch job and related queries, which compute one risk score per province over a date window."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spatewatch.functions.parsing import file_name
from spatewatch.operators.comparison import compare_batch_and_event_scores
from spatewatch.operators.province_scores import (
    explain_scores,
    rank_weight_scenarios,
    score_provinces,
    build_weight_scenarios,
)
from spatewatch.operators.run_requests import resolve_effective_windows, score_requests
from spatewatch.operators.totals import (
    DailyTotals,
    count_readings_per_day,
    reading_totals_aggs,
    compute_window_totals,
)
from spatewatch.plans.backfill import backfill_daily_runs, daily_runs_table
from spatewatch.plans.intake import accept_csv_files, rejected_files_table
from spatewatch.plans.risk_run import ScoredRun, publish_run, score_dataset
from spatewatch.queries.inputs import (
    MONTHLY_RUN,
    REPORT_TIME,
    SCHEDULED_RUN,
    SCHEDULED_TIME,
    Inputs,
)
from spatewatch.schemas import PROVINCE_SCORE_SCHEMA
from spatewatch.sinks.risk_table import RiskTable
from spatewatch.workspace import materialize, make_temp_path


def province_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the month, write its GeoJSON snapshot and append the results to a risk table."""
    inputs = Inputs(spark, data_dir)
    run = score_dataset(
        inputs.observations, inputs.centroids, "observations", MONTHLY_RUN
    )
    return _publish_run(run, REPORT_TIME, make_temp_path(spark, "monthly-run"))


def province_risk_run_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job without explicit dates, falling back to the latest week if its window is empty."""
    inputs = Inputs(spark, data_dir)
    run = score_dataset(
        inputs.observations, inputs.centroids, "observations", SCHEDULED_RUN
    )
    records_df = _publish_run(
        run, SCHEDULED_TIME, make_temp_path(spark, "scheduled-run")
    )
    return records_df.withColumns(
        {"window_start": lit(run.window.start), "window_end": lit(run.window.end)}
    )


def province_risk_run_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job on the CSV files, requiring at least 30 readings per province. Report rejected files."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_temp_path(spark, "inbox-run")
    records_df = accept_csv_files(
        inputs.table("csv_files"),
        rejected_files_table(spark, f"{output_dir}/refused_files"),
    )
    run = score_dataset(
        records_df, inputs.centroids, "inbox", replace(MONTHLY_RUN, min_samples=30)
    )
    return _publish_run(run, REPORT_TIME, output_dir)


def province_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each factor's contribution to a province's monthly score, or why the province is not on the map."""
    inputs = Inputs(spark, data_dir)
    return explain_scores(
        compute_window_totals(inputs.observations, MONTHLY_RUN.window).provinces,
        inputs.centroids,
    )


def score_weight_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how monthly scores and ranks change with equal weights or with one factor excluded."""
    inputs = Inputs(spark, data_dir)
    totals = compute_window_totals(inputs.observations, MONTHLY_RUN.window)
    return rank_weight_scenarios(
        totals.provinces, inputs.centroids, build_weight_scenarios()
    )


def score_definitions_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's monthly batch score with its mean event score over the same window."""
    inputs = Inputs(spark, data_dir)
    return compare_batch_and_event_scores(
        inputs.readings, inputs.centroids, MONTHLY_RUN.window
    )


def dataset_province_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source dataset separately over its full date range, requiring at least 100 readings per province."""
    inputs = Inputs(spark, data_dir)
    totals_df = materialize(
        inputs.readings.groupBy("source_path", "province").agg(*reading_totals_aggs())
    )
    scores_df = score_provinces(
        totals_df, inputs.centroids, min_samples=100, per=["source_path"]
    )
    return scores_df.select(
        "source_path",
        file_name(col("source_path")).alias("source_dataset"),
        *PROVINCE_SCORE_SCHEMA,
    )


def run_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dates of each run request and resolve its effective scoring window."""
    inputs = Inputs(spark, data_dir)
    windows_df = resolve_effective_windows(
        inputs.table("run_requests"), count_readings_per_day(inputs.readings)
    )
    return windows_df.select(
        "request_id", "status", "window_start", "window_end", "records_used"
    )


def run_request_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score provinces for each run request, using its own window and minimum sample count."""
    inputs = Inputs(spark, data_dir)
    return score_requests(
        inputs.table("run_requests"),
        DailyTotals.of_readings(inputs.readings),
        inputs.centroids,
    )


def daily_risk_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a run for each day that has readings, partitioned by ``run_date``."""
    inputs = Inputs(spark, data_dir)
    table = daily_runs_table(spark, make_temp_path(spark, "daily-runs"))
    backfill_daily_runs(inputs.observations, inputs.centroids, table)
    return table.read()


def _publish_run(run: ScoredRun, detected_at: datetime, folder: str) -> DataFrame:
    risk_table = RiskTable(run.provinces.sparkSession, f"{folder}/risk_table")
    publish_run(run, detected_at, f"{folder}/output", risk_table, strict=True)
    return run.records(detected_at)
