"""Test the physical plan properties required for performance and reliability at scale."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from spatewatch.models.weather import scaled_weather
from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.windows import DateWindow
from spatewatch.plans.intake import ingest_csv_files
from spatewatch.queries.catalog import all_queries
from spatewatch.session import build_session
from spatewatch.sources.datasets import read_observations
from spatewatch.streaming.intake import clean_readings_table
from spatewatch.workspace import materialize, make_temp_path, get_shared_dir

QUERIES = all_queries()
ROW_WISE_QUERIES = (
    "observations_clean",
    "event_point_styles",
    "event_jitter",
    "temperature_impute",
    "risk_history_lookback",
)
PARSING_QUERIES = (
    *ROW_WISE_QUERIES,
    "observation_field_quality",
    "csv_files_check",
    "snapshot_features_read",
    "repeated_readings",
)


@pytest.fixture
def plan(spark, data_dir, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(query, mode="simple"):
        (QUERIES[query](spark, data_dir) if isinstance(query, str) else query).explain(
            mode
        )
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_do_not_shuffle(plan, name):
    assert not re.search(r"\bExchange|NestedLoop|Cartesian", plan(name))


@pytest.mark.parametrize("name", PARSING_QUERIES)
def test_parsing_avoids_python_udfs_and_fits_jit_method_size_limit(
    plan, configure, name
):
    configure("spark.sql.adaptive.enabled", "false")
    generated_code = plan(name, "codegen")
    assert "EvalPython" not in generated_code
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_each_field_is_parsed_once(plan, inputs):
    assert (
        plan(inputs.events.groupBy("event_date").count()).count("regexp_extract") == 1
    )


def test_date_filter_is_pushed_down_and_unused_columns_are_pruned(plan, inputs):
    october = DateWindow(date(2025, 10, 1), date(2025, 10, 31))
    physical_plan = plan(
        valid_readings(inputs.observations, october).groupBy("obs_date").count()
    )
    assert "GreaterThanOrEqual(date,2025-10-01)" in physical_plan
    assert (
        "ReadSchema: struct<date:string,rainfall_mm:string,water_level_m:string,is_flood:string>"
        in physical_plan
    )


def test_date_filter_prunes_partitions_of_cleaned_tables(spark, plan, inputs, tmp_path):
    batch_table = ingest_csv_files(
        inputs.table("csv_files"), f"{tmp_path}/readings", f"{tmp_path}/refused"
    )
    streaming_table = clean_readings_table(spark, f"{tmp_path}/clean")
    streaming_table.append(inputs.readings)
    for table in (batch_table, streaming_table):
        single_day_df = valid_readings(
            read_observations(spark, table.path),
            DateWindow(date(2025, 10, 5), date(2025, 10, 5)),
        )
        assert re.search(
            r"PartitionFilters: \[[^\]]*obs_date#\d+ >= 2025-10-05", plan(single_day_df)
        )


def test_exact_model_input_points_need_no_shuffle(plan, inputs):
    with scaled_weather(inputs.events) as weather:
        assert not re.search(r"\bExchange", plan(weather.points))


def test_lookback_filter_is_pushed_down(plan):
    assert "GreaterThanOrEqual(detected_at" in plan("province_view_kpis")


def test_latest_snapshot_query_prunes_content_column(plan):
    assert "content" not in plan("snapshot_newest_per_folder")


def test_hot_keys_are_reduced_before_shuffle(plan):
    assert re.search(r"(?s)Exchange.*partial_max", plan("latest_risk_per_province"))
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit.*Partial", plan("top_events_per_province_day")
    )


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        make_temp_path(spark, "table").startswith(shared_dir)
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_caller_settings_override_defaults(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Paris")
    session = build_session(settings={"spark.sql.session.timeZone": "Asia/Bangkok"})
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Bangkok"
    assert (
        session.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
