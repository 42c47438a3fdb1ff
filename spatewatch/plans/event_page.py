"""Data for the event page, which shows each reading as a scored point on the map."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, row_number

from spatewatch.functions.draws import DEFAULT_SEED
from spatewatch.functions.styling import percent_label, risk_colour
from spatewatch.operators.columns import alias_columns
from spatewatch.operators.events import (
    EVENT_SCHEMA,
    EventScale,
    count_events_per_day,
    extract_events,
    roll_up_summary,
    style_events_for_map,
    summarize_events,
    with_jitter,
    with_time_parts,
)
from spatewatch.operators.locating import with_centroid, with_map_centre
from spatewatch.operators.ranking import kpi_aggs
from spatewatch.operators.sampling import sample_exact_per_group
from spatewatch.operators.selections import (
    DEFAULT_MAP_POINTS,
    MAP_POINT_LIMITS,
    Selection,
    compute_selection_counts,
    build_filter_options,
    get_page_defaults,
)
from spatewatch.operators.trends import with_daily_rank
from spatewatch.operators.windows import DateWindow
from spatewatch.sinks.tables import VersionedTable
from spatewatch.workspace import materialize

_SUMMARY_KEY_SCHEMA = {"event_date": "date", "event_hour": "int", "province": "string"}
HOUR_SUMMARY_SCHEMA = {
    **_SUMMARY_KEY_SCHEMA,
    "event_count": "bigint",
    "flood_events": "bigint",
    "rainfall_mm_mean": "double",
    "water_level_m_mean": "double",
    "scored_count": "bigint",
    "risk_score": "double",
    "first_observed_at": "timestamp_ntz",
    "last_observed_at": "timestamp_ntz",
}


def event_table(
    spark: SparkSession,
    path: str,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> VersionedTable:
    return VersionedTable(
        spark, path, EVENT_SCHEMA, by_date="event_date", derive=derive
    )


def hour_summary_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, HOUR_SUMMARY_SCHEMA, by_date="event_date", small_days=True
    )


def rebuild_event_table(
    observations: DataFrame, centroids: DataFrame, path: str
) -> VersionedTable:
    """Rebuild all partitions of the scored, jittered event table, since a new min or max changes every score.

    The scaling bounds and the write both need every event, so the parsed events are materialized once.
    Only the columns that the table cannot derive are materialized.
    """
    located_events = extract_events(observations, centroids).drop(
        "event_hour", "event_time_label"
    )
    events = materialize(
        located_events.select(
            *(name for name in located_events.columns if name in EVENT_SCHEMA)
        )
    )
    scale = EventScale.over(events)
    table = event_table(
        observations.sparkSession,
        path,
        lambda df: with_jitter(scale.apply(with_time_parts(df))),
    )
    table.replace(events)
    return table


def rebuild_hour_summary_table(
    observations: DataFrame, centroids: DataFrame, path: str
) -> VersionedTable:
    """Rebuild the summary by day, hour and province, which serves everything on the page except the map."""
    table = hour_summary_table(observations.sparkSession, path)
    table.replace(
        roll_up_summary(
            EventPage.from_observations(observations, centroids).cells,
            *_SUMMARY_KEY_SCHEMA,
        )
    )
    return table


def rebuild_page_tables(
    observations: DataFrame, centroids: DataFrame, folder: str
) -> None:
    """Rebuild the event and hourly summary tables. The summary reads the stored events to avoid reparsing."""
    events = rebuild_event_table(observations, centroids, f"{folder}/events").read()
    cells = summarize_events(events, "event_hour", "province").cells
    hour_summary_table(observations.sparkSession, f"{folder}/hours").replace(
        roll_up_summary(cells, *_SUMMARY_KEY_SCHEMA)
    )


@dataclass(frozen=True)
class EventPage:
    """Event page queries. Metrics come from the pre-aggregated ``cells``; only the map reads a day's events."""

    cells: DataFrame
    centroids: DataFrame
    newest_day: date | None
    events_on: Callable[[date], DataFrame]

    @classmethod
    def from_observations(
        cls, observations: DataFrame, centroids: DataFrame
    ) -> "EventPage":
        """Build the page from raw observations in a single pass."""
        summary = summarize_events(
            extract_events(observations, centroids), "event_hour", "province"
        )

        def get_events_for_day(day: date) -> DataFrame:
            return with_jitter(
                summary.scale.apply(
                    extract_events(observations, centroids, DateWindow(day, day))
                )
            )

        return cls(summary.cells, centroids, summary.newest_day, get_events_for_day)

    @classmethod
    def from_folder(cls, folder: str, centroids: DataFrame) -> "EventPage":
        """Load the page from the tables written by ``rebuild_page_tables``. Each selection reads one partition."""
        spark = centroids.sparkSession
        events = event_table(spark, f"{folder}/events")
        cells = hour_summary_table(spark, f"{folder}/hours").read()
        return cls(
            cells,
            centroids,
            cells.agg(F.max("event_date")).first()[0],
            lambda day: events.read([day]),
        )

    def options(self) -> DataFrame:
        """Return the options for the day, location and hour filters."""
        return build_filter_options(self.cells)

    def events(self, selection: Selection = Selection()) -> DataFrame:
        """Return the events for the selected day, location and hours. Scores remain scaled over all events."""
        return self.events_on(selection.day or self.newest_day or date.max).filter(
            selection.matches(self.newest_day)
        )

    def provinces(self, selection: Selection = Selection()) -> DataFrame:
        """Return one row per selected province, with its mean event score and centroid."""
        selected_cells = self.cells.filter(
            self._as_shown(selection).matches(self.newest_day)
        )
        return with_centroid(
            roll_up_summary(selected_cells, "event_date", "province"), self.centroids
        )

    def headline(self, selection: Selection = Selection()) -> DataFrame:
        """Return one row of KPIs: province count, average score and high-risk province count."""
        return self.provinces(selection).agg(*kpi_aggs())

    def ranking(self, selection: Selection = Selection()) -> DataFrame:
        """Return the selected provinces with their ``risk_rank``, for the table below the map."""
        return with_daily_rank(self.provinces(selection)).selectExpr(
            "province",
            "risk_rank",
            "risk_score",
            "flood_rate",
            "flood_events",
            "event_count AS sample_count",
            "rainfall_mm_mean",
            "water_level_m_mean",
            "event_date AS event_start",
            "event_date AS event_end",
            "last_observed_at AS detected_at",
            "lon",
            "lat",
        )

    def top_labels(
        self, selection: Selection = Selection(), top_n: int = 5
    ) -> DataFrame:
        """Return map labels such as ``Nan (71.0%)`` for the highest-risk provinces."""
        score = col("risk_score")
        rank_window = Window.partitionBy("event_date").orderBy(
            score.desc_nulls_last(), "province"
        )
        labels = self.provinces(selection).select(
            row_number().over(rank_window).alias("label_rank"),
            "province",
            score,
            concat("province", lit(" ("), percent_label(score), lit(")")).alias(
                "label"
            ),
            "lon",
            "lat",
            *alias_columns(risk_colour(score)),
        )
        return labels.filter(col("label_rank") <= top_n)

    def map_points(
        self,
        selection: Selection = Selection(),
        max_points: int = DEFAULT_MAP_POINTS,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Return the selected events styled for the map, sampled uniformly if there are more than ``max_points``."""
        min_limit, max_limit = MAP_POINT_LIMITS
        if not min_limit <= max_points <= max_limit:
            raise ValueError(
                f"The map's point limit must be from {min_limit} to {max_limit}, not {max_points}"
            )
        selected_cells = self.cells.filter(
            self._as_shown(selection).matches(self.newest_day)
        )
        events = self.events(self._as_shown(selection)).select(*EVENT_SCHEMA)
        sample = with_map_centre(
            sample_exact_per_group(
                events, count_events_per_day(selected_cells), max_points, seed
            )
        )
        points = style_events_for_map(
            sample, "lon", "lat", "center_lon", "center_lat", "population"
        )
        return points.withColumnRenamed("population", "selected_points")

    def counts(
        self, selection: Selection = Selection(), max_points: int = DEFAULT_MAP_POINTS
    ) -> DataFrame:
        """Return one row with the record counts, hour summary and map caption."""
        return compute_selection_counts(
            selection.as_request(self.cells.sparkSession, max_points), self.cells
        ).drop("view_id")

    def tables(
        self, selection: Selection = Selection(), max_points: int = DEFAULT_MAP_POINTS
    ) -> dict[str, DataFrame]:
        """Return all of the page's DataFrames, keyed by name."""
        return {
            "options": self.options(),
            "counts": self.counts(selection, max_points),
            "headline": self.headline(selection),
            "map_points": self.map_points(selection, max_points),
            "top_labels": self.top_labels(selection),
            "ranking": self.ranking(selection),
        }

    def _as_shown(self, selection: Selection) -> Selection:
        """Normalize the selected hours as ``counts`` does, so that all parts of the page show the same events."""
        return selection.among(self._offered_hours) if selection.hours else selection

    @cached_property
    def _offered_hours(self) -> list[int]:
        return get_page_defaults(self.cells)[1]
