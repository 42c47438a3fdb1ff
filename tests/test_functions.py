import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col, hour, least, lit, struct

from spatewatch.functions import geo, numeric, styling, times
from spatewatch.operators.columns import alias_columns
from tests.support import create_df, collect_rows, to_utm


@pytest.fixture
def given(spark):
    """Return the input column that ``apply`` populates with test values."""
    return col("x")


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="double"):
        df = create_df(spark, [{"x": value} for value in values], {"x": data_type})
        return [
            row["result"] for row in collect_rows(df.select(expression.alias("result")))
        ]

    return evaluate


def test_clip_preserves_nulls(apply, given):
    assert apply(numeric.clip(given, 0.0, 1.0), [-1.0, 0.4, 2.0, None]) == [
        0.0,
        0.4,
        1.0,
        None,
    ]


def test_non_finite_values_become_null(apply, given):
    assert apply(numeric.finite(given), [1.5, math.nan, math.inf, -math.inf, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_min_max_scaling_with_near_equal_bounds_returns_zero_even_for_null(
    apply, given
):
    assert apply(numeric.min_max_scaled(given, lit(2.0), lit(6.0)), [3.0, None]) == [
        0.25,
        None,
    ]
    assert apply(
        numeric.min_max_scaled(given, lit(2.0), lit(2.0 + 1e-10)), [2.0, None]
    ) == [0.0, 0.0]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_round_half_even_matches_numpy(apply, given, decimals):
    values = np.arange(-3000, 3000) / 200
    assert (
        apply(numeric.round_half_even(given, decimals), values)
        == np.round(values, decimals).tolist()
    )


def test_risk_colour_interpolates_gradient(apply, given):
    scores = np.arange(-64, 1100) / 1024
    expected_channels = [
        np.rint(np.interp(scores, np.linspace(0, 1, 5), channel))
        for channel in zip(*styling.GRADIENT)
    ]
    assert (
        apply(array(*styling.risk_colour(given).values()), scores)
        == np.transpose(expected_channels).tolist()
    )


def test_event_style(apply, given):
    style = struct(*alias_columns(styling.event_style(given, lit(1))))
    scored, unscored = apply(style, [0.5, None])
    assert list(scored.values()) == [
        "50.0%",
        "Flood event",
        1600,
        170,
        145,
        42,
        201,
        92,
    ]
    assert set(unscored.values()) == {None, "Flood event"}


def test_province_style_handles_out_of_range_score(apply, given):
    (style,) = apply(struct(*alias_columns(styling.province_style(given))), [1e6])
    assert (style["risk_label"], style["radius_m"], style["alpha"]) == (
        "100000000.0%",
        None,
        90_000_160,
    )


def test_labels_match_python_formatting(apply, given):
    scores = [step / 1000 for step in range(-20, 1021)]
    assert apply(styling.score_label(given), scores) == [
        f"{score:.2f}" for score in scores
    ]
    assert apply(styling.percent_label(given), scores) == [
        f"{np.round(score * 100, 1):.1f}%" for score in scores
    ]


def test_map_captions(apply, given):
    assert apply(
        styling.map_caption(least(given, lit(1000)), given), [2345, 1000, 0], "bigint"
    ) == [
        "Showing 1,000 of 2,345 event rows on map (downsampled).",
        "Showing 1,000 event rows on map.",
        None,
    ]


def test_wall_clock_times_ignore_daylight_saving(apply, given, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    dst_gap_times = [datetime(2025, 3, 9, 2, 30, 15)]
    assert apply(times.minute_label(given), dst_gap_times, "timestamp_ntz") == [
        "2025-03-09 02:30"
    ]
    hour_start = times.hour_start(given.cast("date"), hour(given))
    assert apply(hour_start, dst_gap_times, "timestamp_ntz") == [
        datetime(2025, 3, 9, 2)
    ]
    assert apply(
        times.epoch_second(given, 7), [datetime(1970, 1, 1, 7, 0, 1)], "timestamp_ntz"
    ) == [1]


def test_parse_srid_from_crs_names(apply, given):
    crs_names = [
        None,
        "urn:ogc:def:crs:OGC:1.3:CRS84",
        "EPSG:4326",
        "urn:ogc:def:crs:EPSG::3857",
        "crs84",
        "EPSG:04326",
    ]
    assert apply(geo.parse_srid(given), crs_names, "string") == [
        4326,
        4326,
        4326,
        3857,
        None,
        None,
    ]


def test_from_web_mercator_inverts_forward_projection(apply):
    x = math.radians(100.5)
    y = math.log(math.tan(math.pi / 4 + math.radians(13.75) / 2))
    point = geo.from_web_mercator(
        lit(x * geo.EQUATOR_RADIUS_M), lit(y * geo.EQUATOR_RADIUS_M)
    )
    assert apply(point, [0.0]) == [pytest.approx({"lon": 100.5, "lat": 13.75})]


@pytest.mark.parametrize(
    ("srid", "lon", "lat"),
    [(32647, 100.5, 13.75), (32648, 103.2, 19.9), (32756, 151.2, -33.9)],
)
def test_from_utm_inverts_reference_projection(apply, given, srid, lon, lat):
    point = geo.from_utm(*map(lit, to_utm(lon, lat, srid)), given)
    assert apply(point, [srid], "int") == [
        pytest.approx({"lon": lon, "lat": lat}, abs=1e-7)
    ]


def test_points_round_trip_through_ewkt(apply, given):
    ewkt = geo.to_ewkt(given, lit(1e-5))
    assert apply(geo.to_ewkt(given, lit(13.75)), [100.5, math.nan]) == [
        "SRID=4326;POINT(100.5 13.75)",
        None,
    ]
    assert apply(array(*geo.from_ewkt(ewkt)), [100.1 / 3, None]) == [
        [100.1 / 3, 1e-5],
        [None, None],
    ]
