"""Queries on the stored risk table: the province page, maintenance, audits and backtests."""

import uuid
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spatewatch.operators.history import (
    audit_records,
    lookback_start,
    get_latest_records,
    compute_score_changes,
    filter_by_lookback,
)
from spatewatch.operators.published import compute_calibration, with_published_score
from spatewatch.plans.province_page import ProvincePage
from spatewatch.plans.risk_run import publish_run, score_dataset
from spatewatch.plans.upkeep import (
    compact_history,
    current_risk_table,
    upsert_current_risk,
    with_merge_action,
)
from spatewatch.queries.inputs import LAST_WEEK_START, MONTHLY_RUN, REPORT_TIME, Inputs
from spatewatch.sinks.database import RiskDatabase
from spatewatch.workspace import make_temp_path

DATABASE_URL_SETTING = "spark.spatewatch.databaseUrl"


def province_view_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by their latest record from the last 90 days."""
    return ProvincePage.at(Inputs(spark, data_dir).records, REPORT_TIME).ranking()


def province_view_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one styled point per province on the province page, with the map centre."""
    return ProvincePage.at(Inputs(spark, data_dir).records, REPORT_TIME).map_points()


def province_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the province page KPIs."""
    return ProvincePage.at(Inputs(spark, data_dir).records, REPORT_TIME).headline()


def risk_history_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the last 90 days, with coordinates as ``lon`` and ``lat`` columns."""
    return filter_by_lookback(Inputs(spark, data_dir).records, REPORT_TIME)


def latest_risk_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each province, regardless of age."""
    return get_latest_records(Inputs(spark, data_dir).records, ["province"])


def latest_risk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current records after upserting the last week's runs and then replaying the older ones."""
    records = Inputs(spark, data_dir).records
    table = current_risk_table(spark, make_temp_path(spark, "current-risk"))
    is_recent = col("detected_at") >= datetime.combine(
        LAST_WEEK_START, time(tzinfo=UTC)
    )
    upsert_current_risk(table, records.filter(~is_recent))
    before = table.read()
    upsert_current_risk(table, records.filter(is_recent))
    upsert_current_risk(table, records.filter(~is_recent))
    return with_merge_action(table.read(), before)


def risk_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the risk table without the duplicates appended by reruns."""
    return compact_history(
        Inputs(spark, data_dir).records, make_temp_path(spark, "compacted-risk")
    ).read()


def risk_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each data quality rule."""
    inputs = Inputs(spark, data_dir)
    return audit_records(inputs.records, inputs.centroids)


def risk_change_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's score change between runs, flagging transitions into and out of high risk."""
    return compute_score_changes(Inputs(spark, data_dir).records)


def readings_with_published_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the score published on the province page as of its observation time."""
    inputs = Inputs(spark, data_dir)
    columns = ("row_id", "observed_at", "province", "is_flood")
    readings = with_published_score(inputs.readings.select(*columns), inputs.records)
    return readings.select(*columns, "published_at", "published_score")


def published_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed flood rate for each band of published scores."""
    inputs = Inputs(spark, data_dir)
    return compute_calibration(inputs.readings, inputs.records)


def spatial_db_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the risk table to a new database table, append the monthly run, and read back the last 90 days.

    The JDBC URL comes from ``spark.spatewatch.databaseUrl``. If it is unset, a local session
    falls back to an in-memory Derby database, which no other process can access.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url is None and spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to the JDBC URL of a database that all executors can reach"
        )
    inputs = Inputs(spark, data_dir)
    database = RiskDatabase(
        spark,
        url or "jdbc:derby:memory:spatewatch;create=true",
        table=f"risk_{uuid.uuid4().hex}",
    )
    database.append(inputs.records)
    run = score_dataset(
        inputs.observations, inputs.centroids, "observations", MONTHLY_RUN
    )
    publish_run(
        run, REPORT_TIME, make_temp_path(spark, "database-run"), database, strict=True
    )
    return database.read(lookback_start(REPORT_TIME))
