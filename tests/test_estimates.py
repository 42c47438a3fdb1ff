import math

import numpy as np
import pytest

from spatewatch.queries import estimates
from spatewatch.queries.inputs import Inputs
from spatewatch.schemas import METRICS
from tests.support import collect_by_key, collect_rows, run_reference_sql


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def provinces(spark, folder):
    """Map each province in the centroid lookup table to its valid readings."""
    readings = run_reference_sql("valid_readings", folder).to_pandas()
    return {
        province: readings[readings.province == province]
        for province in collect_by_key(Inputs(spark, folder).centroids, "province")
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    metric_values = (
        run_reference_sql("scored_events", folder)
        .to_pandas()
        .melt("province", METRICS, "metric")
        .dropna()
    )
    groups = {
        key: np.sort(rows.value)
        for key, rows in metric_values.groupby(["province", "metric"])
    }
    actual = collect_rows(estimates.approx_metric_quantiles(spark, folder))
    assert sorted((row["province"], row["metric"]) for row in actual) == sorted(groups)
    for row in actual:
        values = groups[row["province"], row["metric"]]
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = np.flatnonzero(values == row[column]) + 1
            assert abs(ranks - quantile * len(values)).min() <= len(values) / 1000 + 1


def test_reporting_minutes_are_exact(spark, folder, provinces):
    expected = []
    for province, readings in provinces.items():
        minutes = readings.observed_at.astype(str).str[:16]
        periods = [*minutes.groupby(minutes.str[:7]), ("all", minutes)]
        expected += [
            (province, period, len(rows), rows.nunique())
            for period, rows in periods
            if len(rows)
        ]
    assert sorted(
        map(tuple, estimates.approx_reporting_minutes(spark, folder).collect())
    ) == sorted(expected)


def test_sample_means_are_within_standard_error_bounds(spark, folder, provinces):
    actual = collect_by_key(estimates.approx_province_means(spark, folder), "province")
    assert actual.keys() == provinces.keys()
    for province, readings in provinces.items():
        row = actual[province]
        sample_size = actual[province]["sampled_count"]
        assert abs(sample_size - len(readings) / 10) <= 5 * math.sqrt(
            len(readings) / 10
        )
        assert (row["flood_rate"] is None, row["rainfall_mm_se"] is None) == (
            sample_size < 1,
            sample_size < 2,
        )
        for metric in ("rainfall_mm", "water_level_m") if sample_size >= 30 else ():
            std_error = readings[metric].std() / math.sqrt(sample_size)
            assert abs(row[f"{metric}_mean"] - readings[metric].mean()) <= 6 * std_error
            assert row[f"{metric}_se"] == pytest.approx(std_error, rel=0.5)
