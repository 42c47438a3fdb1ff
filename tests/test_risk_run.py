import json
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest
from spatewatch.plans.backfill import backfill_daily_runs, daily_runs_table
from spatewatch.queries import drills
from spatewatch.queries.drills import province_risk_run_summary
from tests.made_up import make_reading
from tests.support import collect_by_key, observations, run_reference_sql

SNAPSHOT_FILENAME = "flood_risk_2025-10-01_2025-10-31.geojson"
READINGS = [
    make_reading(province="Alder", water_level_m=1, rainfall_mm=0, humidity_percent=60),
    make_reading(
        province="Alder", water_level_m=1, rainfall_mm=20, humidity_percent=None
    ),
    make_reading(
        province="Birch",
        water_level_m=2,
        rainfall_mm=30,
        humidity_percent=80,
        is_flood=1,
    ),
    make_reading(
        province=" Birch", water_level_m=4, rainfall_mm=30, humidity_percent=80
    ),
]


@pytest.mark.parametrize(
    "drill", [drills.province_risk_run_summary, drills.province_risk_rerun]
)
def test_scenario_query_executes_full_job_for_each_run(
    spark, odd_dir, monkeypatch, drill
):
    job_spy = Mock(wraps=drills.run_risk_job)
    monkeypatch.setattr(drills, "run_risk_job", job_spy)
    drill(spark, odd_dir)
    assert job_spy.call_count == 3


def test_run_summary_reports_outcome_of_each_store_scenario(spark, odd_dir):
    point_count = run_reference_sql("province_risk_run", odd_dir).num_rows
    records_used = sum(
        run_reference_sql("province_score_breakdown", odd_dir)[
            "sample_count"
        ].to_pylist()
    )
    reports = collect_by_key(province_risk_run_summary(spark, odd_dir), "store")
    outcomes = {
        name: (row["db_status"], row["rows_inserted"], bool(row["db_error"]))
        for name, row in reports.items()
    }
    assert outcomes == {
        "none": ("disabled", 0, False),
        "working": ("ok", point_count, False),
        "failing": ("error", 0, True),
    }
    assert {
        (row["records_used"], row["province_points"]) for row in reports.values()
    } == {(records_used, point_count)}


def test_backfill_resumes_after_interruption_and_reprocesses_selected_days(
    spark, centroids, tmp_path, monkeypatch
):
    days = [date(2025, 10, day) for day in (1, 8, 9)]
    rows = [make_reading(date=str(day)) for day in days]
    table = daily_runs_table(spark, str(tmp_path))
    commit = table.replace_days

    def commit_and_interrupt(*args):
        commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "replace_days", commit_and_interrupt)
        backfill_daily_runs(
            observations(spark, rows),
            centroids,
            table,
            min_samples=2,
            days_per_commit=2,
        )
    assert (
        backfill_daily_runs(observations(spark, rows), centroids, table, min_samples=2)
        == days[2:]
    )
    assert collect_by_key(table.read(), "run_date", "sample_count") == {
        days[1]: 2,
        days[2]: 2,
    }

    backfill_daily_runs(
        observations(spark, rows * 2), centroids, table, min_samples=2, redo=[days[1]]
    )
    assert collect_by_key(table.read(), "run_date", "sample_count") == {
        days[1]: 4,
        days[2]: 2,
    }
