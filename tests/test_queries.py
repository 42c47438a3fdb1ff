"""Test each catalog query against its DuckDB reference SQL. Queries without SQL are tested with their operators."""

import pytest

from spatewatch.operators.joins import BROADCAST_LIMIT_SETTING
from spatewatch.operators.spreading import ROWS_PER_TASK_SETTING
from spatewatch.queries.catalog import all_queries
from spatewatch.queries.statements import has_statement
from tests import made_up
from tests.support import assert_tables_equal, run_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# These queries return rows for their scenarios, regimes or provinces even when there are no readings.
ROW_COUNTS_WITHOUT_READINGS = {
    "province_risk_run_summary": 3,
    "risk_source_chain": 4,
    "weather_regimes": 4,
    "approx_province_means": 7,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_on_sample_tables(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_tables_equal(result, run_reference_sql(name, data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_on_edge_cases_with_forced_shuffle_and_salting(
    spark, odd_dir, configure, name
):
    """Exercise the shuffle and salting code paths used for large data, in a time zone with daylight saving."""
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_LIMIT_SETTING, "-1")
    configure(ROWS_PER_TASK_SETTING, "3")
    result = QUERIES[name](spark, odd_dir).toArrow()
    assert result.num_rows > 0
    assert_tables_equal(result, run_reference_sql(name, odd_dir))


@pytest.mark.parametrize(
    "name",
    ["province_risk_run", "province_score_breakdown", "score_definitions_compare"],
)
def test_matches_reference_when_month_has_no_readings(spark, tmp_path, name):
    tables = made_up.make_edge_case_tables()
    for row in tables["observations"]:
        row["date"] = row["date"] and row["date"].replace("2025-", "2024-")
    result = QUERIES[name](spark, made_up.write_tables(tmp_path, tables)).toArrow()
    assert result.num_rows > 0
    assert_tables_equal(result, run_reference_sql(name, tmp_path))


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_input(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir).toArrow()
    if has_statement(name):
        assert_tables_equal(result, run_reference_sql(name, empty_dir))
    else:
        assert result.num_rows == ROW_COUNTS_WITHOUT_READINGS.get(name, 0)
