"""Test that retries do not change results. Each task fails once after emitting its rows, simulating executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count

from spatewatch.plans.event_page import EventPage
from spatewatch.plans.intake import quarantine_invalid_rows
from spatewatch.queries.inputs import Inputs
from spatewatch.workspace import materialize_with_metrics
from tests.support import assert_tables_equal, run_reference_sql


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def unreliable(odd):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return odd.observations.repartition(3).mapInArrow(
        fail_first_attempt, odd.observations.schema
    )


def test_metrics_count_each_row_exactly_once(odd, unreliable):
    materialized_df, metrics = materialize_with_metrics(unreliable, rows=count("*"))
    assert metrics["rows"] == materialized_df.count() == odd.observations.count()


def test_quarantined_rows_are_written_exactly_once(odd, unreliable, tmp_path):
    table = quarantine_invalid_rows(unreliable, odd.centroids, str(tmp_path))
    assert_tables_equal(
        table.read().toArrow(), run_reference_sql("observations_quarantine", odd.folder)
    )


def test_map_points_are_deterministic_across_retries(odd, unreliable):
    pages = (
        EventPage.from_observations(df, odd.centroids)
        for df in (unreliable, odd.observations)
    )
    assert_tables_equal(*(page.map_points(max_points=1000).toArrow() for page in pages))
