import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf

from spatewatch.functions.draws import uniform_draw
from spatewatch.operators.events import (
    extract_events,
    roll_up_summary,
    scored_events,
    summarize_events,
    with_jitter,
)
from spatewatch.operators.sampling import sample_exact_per_group
from spatewatch.operators.selections import Selection
from spatewatch.plans.event_page import (
    EventPage,
    rebuild_event_table,
    rebuild_page_tables,
)
from spatewatch.queries import events as queries
from spatewatch.queries.inputs import Inputs
from tests.made_up import make_reading
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    observations,
    collect_rows,
    run_reference_sql,
)

LOW_RISK_FIELDS = {
    "water_level_m": 0,
    "rainfall_mm": 0,
    "humidity_percent": 50,
    "temperature_c": 20,
}
HIGH_RISK_FIELDS = {
    "water_level_m": 10,
    "rainfall_mm": 100,
    "humidity_percent": 100,
    "temperature_c": 30,
    "is_flood": 1,
}


@pytest.fixture
def scores(spark, centroids):
    return lambda *rows: collect_by_key(
        scored_events(observations(spark, rows), centroids),
        "row_id",
        "event_risk_score",
    )


@pytest.fixture(scope="module")
def page(inputs):
    return EventPage.from_observations(inputs.observations, inputs.centroids)


@pytest.fixture(scope="module")
def all_events(data_dir):
    return run_reference_sql("scored_events", data_dir)


def assert_proportional(sample, population, column):
    sample_counts = Counter(row[column] for row in sample)
    for value, count in Counter(row[column] for row in population).items():
        expected_count = count * len(sample) / len(population)
        assert (
            abs(sample_counts[value] - expected_count)
            <= 5 * math.sqrt(expected_count) + 5
        )


def test_score_applies_factor_weights_with_scaling_bounds_from_events_only(scores):
    single_factor_rows = [
        make_reading(**{**LOW_RISK_FIELDS, factor: value})
        for factor, value in HIGH_RISK_FIELDS.items()
    ]
    excluded_rows = make_reading(province="Atlantis", water_level_m=99), make_reading(
        humidity_percent=None, rainfall_mm=999
    )
    expected = dict(enumerate([0.42, 0.30, 0.08, 0.05, 0.15, 0.0, 1.0]))
    assert scores(
        *single_factor_rows,
        make_reading(**LOW_RISK_FIELDS),
        make_reading(**HIGH_RISK_FIELDS),
        *excluded_rows,
    ) == pytest.approx(expected)


def test_null_temperature_gives_null_score_unless_temperature_is_constant(scores):
    null_temperature_row = make_reading(temperature_c=None, is_flood=1)
    assert (
        scores(
            null_temperature_row,
            make_reading(temperature_c=20),
            make_reading(temperature_c=30),
        )[0]
        is None
    )
    assert scores(null_temperature_row, make_reading(temperature_c=20))[0] == 0.15
    assert scores(null_temperature_row)[0] == 0.15


@pytest.mark.parametrize(
    "temperatures", [(20, 30, None), (20, 20, None), (None, None, None)]
)
def test_single_pass_summary_matches_mean_of_event_scores(
    spark, centroids, scores, temperatures
):
    rows = [
        make_reading(temperature_c=value, water_level_m=level**2)
        for level, value in enumerate(temperatures)
    ]
    non_null_scores = [score for score in scores(*rows).values() if score is not None]
    summary_df = summarize_events(
        extract_events(observations(spark, rows), centroids)
    ).cells
    (daily_summary,) = collect_rows(roll_up_summary(summary_df, "event_date"))
    assert (daily_summary["event_count"], daily_summary["scored_count"]) == (
        3,
        len(non_null_scores),
    )
    assert daily_summary["risk_score"] == pytest.approx(np.mean(non_null_scores))


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_stored_events_match_reference_sql_and_jitter_query(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    stored_df = queries.event_view_build(spark, input_dir)
    unjittered_df = stored_df.drop("lon", "lat").withColumnsRenamed(
        {"lon_center": "lon", "lat_center": "lat"}
    )
    assert_tables_equal(
        unjittered_df.toArrow(),
        run_reference_sql("scored_events", input_dir).select(unjittered_df.columns),
    )
    jittered_df = queries.event_jitter(spark, input_dir)
    assert_tables_equal(
        stored_df.select(*jittered_df.columns).toArrow(), jittered_df.toArrow()
    )


def test_rebuild_event_table_reads_each_observation_once(spark, centroids, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def track_read():
        read_count.add(1)
        return True

    df = observations(
        spark, [make_reading(**LOW_RISK_FIELDS), make_reading(**HIGH_RISK_FIELDS)]
    ).where(track_read.asNondeterministic()())
    stored_df = rebuild_event_table(df, centroids, str(tmp_path)).read()
    assert collect_by_key(stored_df, "row_id", "event_risk_score") == pytest.approx(
        {0: 0.0, 1: 1.0}
    )
    assert read_count.value == 2


def test_rebuild_event_table_keeps_duplicates_and_null_scores_and_allows_empty_output(
    spark, centroids, tmp_path
):
    # The null values and duplicate row IDs are synthetic test data.
    excluded_rows = [
        make_reading(province=None, water_level_m=99),
        make_reading(humidity_percent=None),
        make_reading(date=None),
    ]
    df = observations(
        spark,
        [
            make_reading(**LOW_RISK_FIELDS),
            make_reading(**HIGH_RISK_FIELDS),
            make_reading(temperature_c=None),
            *excluded_rows,
        ],
    )
    stored_df = rebuild_event_table(df.union(df), centroids, str(tmp_path)).read()
    score_rows = stored_df.select("row_id", F.round("event_risk_score", 9)).collect()
    assert Counter(map(tuple, score_rows)) == {(0, 0.0): 2, (1, 1.0): 2, (2, None): 2}
    for rows in (excluded_rows, []):
        assert (
            rebuild_event_table(observations(spark, rows), centroids, str(tmp_path))
            .read()
            .isEmpty()
        )


def test_jitter_is_gaussian_uncorrelated_and_within_map_bounds(spark, data_dir):
    points = queries.event_jitter(spark, data_dir).toPandas()
    assert points.lon.agg(["min", "max"]).tolist() + points.lat.agg(
        ["min", "max"]
    ).tolist() == [97, 106, 5, 21]
    interior = points[
        points.lon_center.between(97.7, 105.3) & points.lat_center.between(5.7, 20.3)
    ]
    lon_offsets = (interior.lon - interior.lon_center) / 0.12
    lat_offsets = (interior.lat - interior.lat_center) / 0.10
    std_error = len(interior) ** -0.5
    for offsets in (lon_offsets, lat_offsets):
        assert (
            abs(offsets.mean()) < 5 * std_error
            and abs(offsets.std() - 1) < 4 * std_error
        )
        assert abs(offsets.between(-1, 1).mean() - 0.6827) < 2.5 * std_error
    assert abs(lon_offsets.corr(lat_offsets)) < 5 * std_error


def test_jitter_is_independent_of_partitioning(spark):
    events_df = spark.range(500).selectExpr(
        "id AS row_id", "100.0D AS lon_center", "14.0D AS lat_center"
    )
    lon_by_id = collect_by_key(with_jitter(events_df), "row_id", "lon")
    assert lon_by_id == collect_by_key(
        with_jitter(events_df.repartition(3)), "row_id", "lon"
    )
    assert len(set(lon_by_id.values())) == 500


@pytest.mark.parametrize("margin", [8.0, -3.0])
def test_exact_sample_selects_smallest_draws_even_if_first_pass_undersamples(
    spark, margin
):
    df = spark.range(3000).selectExpr(
        "id AS row_id", "CASE WHEN id < 7 THEN 0 WHEN id < 57 THEN 1 ELSE 2 END AS day"
    )
    sorted_rows = collect_rows(df.orderBy(uniform_draw(col("row_id"), "sample")))
    expected = {
        row["row_id"]
        for day in range(3)
        for row in [row for row in sorted_rows if row["day"] == day][:50]
    }
    group_sizes_df = df.groupBy("day").agg(F.count("*").alias("population"))
    assert (
        set(
            collect_by_key(
                sample_exact_per_group(
                    df.repartition(5), group_sizes_df, 50, margin=margin
                ),
                "row_id",
            )
        )
        == expected
    )


def test_daily_sample_is_uniform_with_exact_size(spark, data_dir, all_events):
    sample = collect_by_key(queries.event_map_sample(spark, data_dir), "row_id")
    events = all_events.select(
        ["row_id", "event_date", "event_hour", "province", "event_risk_score"]
    ).to_pylist()
    for day in {event["event_date"] for event in events}:
        population = [event for event in events if event["event_date"] == day]
        daily_sample = [event for event in population if event["row_id"] in sample]
        assert len(daily_sample) == min(len(population), 1000)
        assert all(
            sample[event["row_id"]] == {**event, "day_events": len(population)}
            for event in daily_sample
        )
        assert_proportional(daily_sample, population, "province")
        assert_proportional(daily_sample, population, "event_hour")


def test_default_map_shows_styled_points_for_latest_date(spark, data_dir, all_events):
    points = queries.event_view_map(spark, data_dir).toArrow()
    date_by_id = dict(
        zip(all_events["row_id"].to_pylist(), all_events["event_date"].to_pylist())
    )
    styles = run_reference_sql("event_point_styles", data_dir)
    latest_date = max(date_by_id.values())
    expected = styles.filter(
        [date_by_id[row_id] == latest_date for row_id in styles["row_id"].to_pylist()]
    )
    assert_tables_equal(points.select(styles.column_names), expected)


def test_map_is_downsampled_to_limit_and_centered_on_sampled_points(page):
    selected_events = collect_rows(page.events())
    points = collect_rows(page.map_points(max_points=1000))
    assert len(points) == 1000 < len(selected_events) == points[0]["selected_points"]
    assert points[0]["center_lat"] == pytest.approx(
        np.mean([point["lat"] for point in points])
    )
    assert_proportional(points, selected_events, "province")
    with pytest.raises(ValueError, match="from 1000 to 60000"):
        page.map_points(max_points=999)


def test_page_tables_apply_same_selection(page):
    selection = Selection(date(2025, 10, 29), "Marovan", (9, 7))
    tables = {name: collect_rows(df) for name, df in page.tables(selection).items()}
    (counts,), (ranking,), (headline,) = (
        tables["counts"],
        tables["ranking"],
        tables["headline"],
    )
    assert counts["hour_summary"] == "09, 07"
    assert (
        len(tables["map_points"])
        == counts["selection_total"]
        == ranking["sample_count"]
        < counts["day_total"]
    )
    point_scores = [
        point["risk_score"]
        for point in tables["map_points"]
        if point["risk_score"] is not None
    ]
    assert (
        ranking["risk_score"]
        == headline["avg_risk_score"]
        == pytest.approx(np.mean(point_scores))
    )


@pytest.mark.parametrize(
    ("times", "hours", "events"),
    [
        (("", ""), [6], 2),
        ((" 07:00", " 08:00"), [6], 2),
        ((" 07:00", " 08:00"), [6, 7], 1),
    ],
)
def test_page_tables_ignore_unavailable_hours(spark, centroids, times, hours, events):
    df = observations(spark, [make_reading(date=f"2025-10-01{time}") for time in times])
    tables = EventPage.from_observations(df, centroids).tables(Selection(hours=hours))
    event_counts = (
        tables["counts"].first().selection_total,
        tables["ranking"].first().sample_count,
        tables["map_points"].count(),
    )
    assert event_counts == (events,) * 3


def test_selection_without_events_returns_empty_tables(page):
    tables = page.tables(Selection(location="marovan"))
    assert all(
        tables[name].isEmpty() for name in ("map_points", "top_labels", "ranking")
    )
    assert tables["counts"].first().caption is None


def test_stored_page_matches_computed_page_and_reads_one_partition(
    spark, odd_dir, tmp_path
):
    edge_case_inputs = Inputs(spark, odd_dir)
    rebuild_page_tables(
        edge_case_inputs.observations, edge_case_inputs.centroids, str(tmp_path)
    )
    stored_page = EventPage.from_folder(str(tmp_path), edge_case_inputs.centroids)
    expected_tables = EventPage.from_observations(
        edge_case_inputs.observations, edge_case_inputs.centroids
    ).tables()
    for name, df in stored_page.tables().items():
        assert_tables_equal(df.toArrow(), expected_tables[name].toArrow())
    assert {path.split("/")[-2] for path in stored_page.events().inputFiles()} == {
        "event_date=2025-10-31"
    }
