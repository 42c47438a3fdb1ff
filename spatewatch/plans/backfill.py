"""Backfill of daily scoring runs for historical dates."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit

from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.province_scores import DEFAULT_MIN_SAMPLES
from spatewatch.operators.run_requests import score_runs
from spatewatch.operators.totals import DailyTotals
from spatewatch.operators.windows import DEFAULT_DAYS_BACK
from spatewatch.schemas import POINT_SCHEMA, PROVINCE_SCORE_SCHEMA
from spatewatch.sinks.tables import VersionedTable
from spatewatch.workspace import create_report_df

DAILY_RUN_SCHEMA = {"run_date": "date", **PROVINCE_SCORE_SCHEMA, **POINT_SCHEMA}


def daily_runs_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, DAILY_RUN_SCHEMA, by_date="run_date", small_days=True
    )


def backfill_daily_runs(
    raw_df: DataFrame,
    centroids_df: DataFrame,
    table: VersionedTable,
    min_samples: int = DEFAULT_MIN_SAMPLES,
    redo: Iterable[date] = (),
    days_per_commit: int = 92,
) -> list[date]:
    """Score every date that has readings but is missing from ``table``, and return the dates written.

    Dates are committed in atomic batches, and a date with no qualifying province is also marked
    complete. After an interruption, calling this again resumes with the remaining dates.
    Dates in ``redo`` are recomputed and overwritten without affecting other dates.
    """
    daily = DailyTotals.of_readings(valid_readings(raw_df))
    pending_dates = sorted((set(daily.days) - table.days()) | set(redo))
    run_settings = {
        "window_start": date_sub("run_date", DEFAULT_DAYS_BACK),
        "window_end": col("run_date"),
        "min_samples": lit(min_samples),
    }
    for offset in range(0, len(pending_dates), days_per_commit):
        batch_dates = pending_dates[offset : offset + days_per_commit]
        runs_df = create_report_df(
            table.spark,
            [{"run_date": day} for day in batch_dates],
            {"run_date": "date"},
        )
        table.replace_days(
            score_runs(
                runs_df.withColumns(run_settings),
                ["run_date", "min_samples"],
                daily,
                centroids_df,
            ),
            batch_dates,
        )
    return pending_dates
