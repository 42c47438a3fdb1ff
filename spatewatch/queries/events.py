"""Queries for the event page and for trends derived from individually scored events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.operators.events import (
    count_events_per_day,
    roll_up_summary,
    scored_events,
    style_events_for_map,
    summarize_events,
    with_jitter,
)
from spatewatch.operators.quality import compute_metric_extremes
from spatewatch.operators.ranking import kpi_aggs
from spatewatch.operators.regions import find_high_risk_regions
from spatewatch.operators.sampling import sample_exact_per_group
from spatewatch.operators.selections import (
    Selection,
    compute_selection_counts,
    build_filter_options,
    compute_hour_precision,
    count_events_per_hour,
    compute_selection_kpis,
    compute_selection_rankings,
)
from spatewatch.operators.trends import (
    compute_rank_changes,
    get_top_risk_events,
    find_high_risk_spells,
)
from spatewatch.plans.event_page import (
    EventPage,
    rebuild_event_table,
    rebuild_hour_summary_table,
)
from spatewatch.queries.inputs import Inputs
from spatewatch.workspace import materialize, make_temp_path

_MEASURE_COLUMNS = ("rainfall_mm", "water_level_m", "is_flood", "event_risk_score")
_RUSH_HOURS_IN_MAROVAN = Selection(date(2025, 10, 30), "Marovan", (6, 7, 8, 17, 18))


def event_view_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events, with jittered coordinates and scores, to a table partitioned by day."""
    inputs = Inputs(spark, data_dir)
    return rebuild_event_table(
        inputs.observations, inputs.centroids, make_temp_path(spark, "events")
    ).read()


def event_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary by day, hour and province, which serves selections without scanning events."""
    inputs = Inputs(spark, data_dir)
    table = rebuild_hour_summary_table(
        inputs.observations, inputs.centroids, make_temp_path(spark, "hour-summary")
    )
    return table.read().drop("first_observed_at")


def event_view_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by mean event score for the latest day."""
    return _build_event_page(spark, data_dir).ranking()


def event_view_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 15,000 styled events for the latest day, with the map centre."""
    return _build_event_page(spark, data_dir).map_points()


def event_top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map labels for the five highest-risk provinces on the latest day."""
    return _build_event_page(spark, data_dir).top_labels()


def event_selection(
    spark: SparkSession, data_dir: str, selection: Selection = _RUSH_HOURS_IN_MAROVAN
) -> DataFrame:
    """Return the scored events for the selected day, location and hours."""
    events = _build_event_page(spark, data_dir).events(selection)
    return events.select(
        "row_id", "observed_at", "province", "event_hour", *_MEASURE_COLUMNS
    )


def event_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event page KPIs for each day."""
    daily_scores, _ = _compute_daily_scores(Inputs(spark, data_dir))
    return daily_scores.groupBy("event_date").agg(
        F.sum("event_count").alias("event_count"), *kpi_aggs()
    )


def event_point_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, size, opacity and colour of each event."""
    inputs = Inputs(spark, data_dir)
    return style_events_for_map(scored_events(inputs.observations, inputs.centroids))


def event_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's coordinates, deterministically jittered around its province centroid."""
    events = with_jitter(Inputs(spark, data_dir).events)
    return events.select("row_id", "province", "lon_center", "lat_center", "lon", "lat")


def event_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 1,000 events per day."""
    events = Inputs(spark, data_dir).events
    summary = summarize_events(events)
    columns = ("row_id", "event_date", "event_hour", "province", "event_risk_score")
    sample = sample_exact_per_group(
        summary.scale.apply(events).select(*columns),
        count_events_per_day(summary.cells),
        size=1000,
    )
    return sample.selectExpr(*columns, "population AS day_events")


def event_metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaling bounds for event scores and the number of events at those bounds."""
    return compute_metric_extremes(Inputs(spark, data_dir).events)


def event_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options and defaults for the page's day, location and hour filters."""
    return build_filter_options(count_events_per_hour(Inputs(spark, data_dir).events))


def dataset_hour_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source dataset's date range and whether it supports filtering by hour."""
    return compute_hour_precision(Inputs(spark, data_dir).events, "source_path")


def view_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record counts, hour summary and map caption for each logged selection."""
    inputs = Inputs(spark, data_dir)
    return compute_selection_counts(
        inputs.table("view_requests"), materialize(count_events_per_hour(inputs.events))
    )


def view_request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs and highest-risk province for each logged selection."""
    return compute_selection_kpis(
        Inputs(spark, data_dir).table("view_requests"),
        _build_event_page(spark, data_dir).cells,
    )


def view_request_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces for each logged selection."""
    return compute_selection_rankings(
        Inputs(spark, data_dir).table("view_requests"),
        _build_event_page(spark, data_dir).cells,
    )


def daily_province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces for each day, with the day-over-day rank change."""
    daily_scores, _ = _compute_daily_scores(Inputs(spark, data_dir))
    select_exprs = (
        "event_date",
        "province",
        "event_count AS sample_count",
        "flood_rate",
        "risk_score",
    )
    return compute_rank_changes(daily_scores.selectExpr(*select_exprs))


def top_events_per_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-risk events per province and day, which a sampled map may miss."""
    inputs = Inputs(spark, data_dir)
    top_events = get_top_risk_events(
        scored_events(inputs.observations, inputs.centroids), count=3
    )
    return top_events.select(
        "event_date",
        "province",
        "event_rank",
        "row_id",
        "observed_at",
        *_MEASURE_COLUMNS
    )


def high_risk_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive high-risk days for each province."""
    return find_high_risk_spells(*_compute_daily_scores(Inputs(spark, data_dir)))


def high_risk_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's high-risk provinces into connected components, linking those at most 150 km apart."""
    inputs = Inputs(spark, data_dir)
    daily_scores, _ = _compute_daily_scores(inputs)
    return find_high_risk_regions(daily_scores, inputs.centroids)


def _build_event_page(spark: SparkSession, data_dir: str) -> EventPage:
    inputs = Inputs(spark, data_dir)
    return EventPage.from_observations(inputs.observations, inputs.centroids)


def _compute_daily_scores(inputs: Inputs) -> tuple[DataFrame, date | None]:
    """Return the mean event score per day and province, along with the latest event date."""
    summary = summarize_events(inputs.events, "province")
    return roll_up_summary(summary.cells, "event_date", "province"), summary.newest_day
