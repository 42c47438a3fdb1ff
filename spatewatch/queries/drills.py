"""Fault-injection drills that let operators check how the jobs handle failures, using their own data."""

from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from spatewatch.plans.dashboard import has_events, get_fallback_view
from spatewatch.plans.risk_run import RunSummary, run_risk_job
from spatewatch.plans.source_chain import (
    make_dataset_source,
    load_with_fallback,
    make_snapshot_source,
    make_table_source,
)
from spatewatch.queries.inputs import (
    MONTHLY_RUN,
    REPORT_TIME,
    SCHEDULED_RUN,
    SCHEDULED_TIME,
    Inputs,
)
from spatewatch.sinks.risk_table import RiskTable, with_detection_day
from spatewatch.workspace import make_temp_path, create_report_df

_RUN_REPORT_SCHEMA = {
    **dict.fromkeys(("store", "dataset", "start_date", "end_date"), "string"),
    **dict.fromkeys(("records_used", "province_points", "rows_inserted"), "bigint"),
    "db_status": "string",
    "db_error": "string",
    "strict_db": "boolean",
    "snapshot_name": "string",
}
_SOURCE_REPORT_SCHEMA = {
    **dict.fromkeys(("scenario", "source", "snapshot_path"), "string"),
    "row_count": "bigint",
    "province_count": "bigint",
    "shown_view": "string",
}
_FAR_FUTURE_TIME = datetime(2030, 1, 1, tzinfo=UTC)


class InterruptedRiskTable(RiskTable):
    """A risk table whose appends fail after the data is staged but before it is committed."""

    def load(self, stored_records: DataFrame) -> None:
        self.table.stage(with_detection_day(stored_records))
        raise InterruptedError("The append was stopped before its commit")


def province_risk_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monthly run with no risk table, a working table and a failing table."""
    inputs = Inputs(spark, data_dir)
    temp_dir = make_temp_path(spark, "store-drill")
    stores = {
        "none": None,
        "working": RiskTable(spark, f"{temp_dir}/working/risk_table"),
        "failing": InterruptedRiskTable(spark, f"{temp_dir}/failing/risk_table"),
    }
    reports = [
        {
            "store": name,
            **asdict(
                _start_monthly_run(
                    inputs, REPORT_TIME, f"{temp_dir}/{name}/output", store
                )
            ),
        }
        for name, store in stores.items()
    ]
    return create_report_df(spark, reports, _RUN_REPORT_SCHEMA)


def province_risk_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a copy of the risk table by province after one interrupted and two successful monthly runs."""
    inputs = Inputs(spark, data_dir)
    temp_dir = make_temp_path(spark, "rerun-drill")
    table_path = f"{temp_dir}/risk_table"
    output_dir = f"{temp_dir}/output"
    store = RiskTable(spark, table_path)
    store.load(inputs.table("risk_history"))
    before = store.read()

    with suppress(InterruptedError):
        _start_monthly_run(
            inputs,
            REPORT_TIME,
            output_dir,
            InterruptedRiskTable(spark, table_path),
            strict=True,
        )
    for hours in (1, 2):
        _start_monthly_run(
            inputs, REPORT_TIME + timedelta(hours=hours), output_dir, store, strict=True
        )

    signed_rows = (
        store.read()
        .withColumn("sign", lit(1))
        .unionByName(before.withColumn("sign", lit(-1)))
    )
    return (
        signed_rows.dropna(subset=["province"])
        .groupBy("province")
        .agg(
            count_if(col("sign") > 0).alias("table_rows"),
            F.sum("sign").alias("appended_rows"),
            F.max("detected_at").alias("newest_detected_at"),
        )
    )


def risk_source_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source serves the pages when the risk table is up, stale or down, or only observations exist."""
    inputs = Inputs(spark, data_dir)
    table = RiskTable(spark, inputs.path("risk_history"))
    missing_table = RiskTable(spark, make_temp_path(spark, "lost-table"))
    snapshot_source = make_snapshot_source(lambda: inputs.table("snapshot_files"))
    dataset_source = make_dataset_source(
        lambda: inputs.observations,
        inputs.centroids,
        "observations",
        SCHEDULED_RUN,
        SCHEDULED_TIME,
    )
    scenarios = {
        "table_up": [
            make_table_source(table.read, REPORT_TIME),
            snapshot_source,
            dataset_source,
        ],
        "table_stale": [
            make_table_source(table.read, _FAR_FUTURE_TIME),
            snapshot_source,
            dataset_source,
        ],
        "table_down": [
            make_table_source(missing_table.read, REPORT_TIME),
            snapshot_source,
            dataset_source,
        ],
        "csv_only": [dataset_source],
    }
    events_available = has_events(lambda: inputs.events)
    reports = []
    for scenario, sources in scenarios.items():
        risk = load_with_fallback(sources)
        view = "events" if events_available else get_fallback_view(risk)
        report_row = (
            scenario,
            risk.source,
            risk.snapshot_path,
            risk.row_count,
            risk.province_count,
            view,
        )
        reports.append(dict(zip(_SOURCE_REPORT_SCHEMA, report_row)))
    return create_report_df(spark, reports, _SOURCE_REPORT_SCHEMA)


def _start_monthly_run(
    inputs: Inputs,
    now: datetime,
    output: str,
    store: RiskTable | None,
    strict: bool = False,
) -> RunSummary:
    """Run the job end to end from its input path, as a scheduler would, reusing no state from earlier runs."""
    spark, dataset_name = inputs.spark, "observations"
    return run_risk_job(
        spark,
        inputs.path(dataset_name),
        inputs.centroids,
        MONTHLY_RUN,
        output,
        store,
        strict,
        now,
        name=dataset_name,
    )
