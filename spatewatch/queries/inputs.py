"""Input tables and reporting dates for the standard report."""

from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.events import extract_events
from spatewatch.operators.history import from_stored_records
from spatewatch.plans.risk_run import RunSettings
from spatewatch.sources.centroids import read_centroids
from spatewatch.sources.datasets import read_observations, read_rows

# The report covers October 2025 and is generated at month end.
MONTHLY_RUN = RunSettings(date(2025, 10, 1), date(2025, 10, 31))
REPORT_TIME = datetime(2025, 11, 1, tzinfo=UTC)

# The month's last week is the holdout set for models and the latest batch in merges.
LAST_WEEK_START = date(2025, 10, 25)

# A scheduled run with no explicit date range, long after the reporting month.
SCHEDULED_TIME = datetime(2026, 1, 15, tzinfo=UTC)
SCHEDULED_RUN = RunSettings(run_date=SCHEDULED_TIME.date())


class Inputs:
    """Lazily loaded input tables, each stored in ``folder`` as ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_rows(self.spark, self.path(name))

    @cached_property
    def observations(self) -> DataFrame:
        return read_observations(self.spark, self.path("observations"))

    @cached_property
    def centroids(self) -> DataFrame:
        return read_centroids(self.spark, self.path("province_centroids"))

    @cached_property
    def readings(self) -> DataFrame:
        return valid_readings(self.observations)

    @cached_property
    def events(self) -> DataFrame:
        return extract_events(self.observations, self.centroids)

    @cached_property
    def records(self) -> DataFrame:
        return from_stored_records(self.table("risk_history"))
