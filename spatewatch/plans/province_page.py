"""Data for the province page, which shows each province's latest stored record."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from spatewatch.functions.parsing import folder_name
from spatewatch.functions.styling import province_style
from spatewatch.operators.history import (
    DEFAULT_LOOKBACK_DAYS,
    get_latest_records,
    filter_by_lookback,
)
from spatewatch.operators.joins import materialize_and_broadcast_if_small
from spatewatch.operators.locating import with_map_centre
from spatewatch.operators.ranking import (
    kpi_aggs,
    risk_sort_order,
    with_global_row_number,
)
from spatewatch.sources.snapshots import get_latest_snapshots, extract_snapshot_features


@dataclass(frozen=True)
class ProvincePage:
    """Province page queries. ``latest`` holds one risk record per province."""

    latest: DataFrame

    @classmethod
    def at(
        cls,
        records: DataFrame,
        now: datetime,
        lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    ) -> "ProvincePage":
        """Build the page as of ``now``, excluding provinces with no records in the lookback window."""
        return cls(
            get_latest_records(
                filter_by_lookback(records, now, lookback_days), ["province"]
            )
        )

    def headline(self) -> DataFrame:
        """Return one row of KPIs: province count, average score and high-risk province count."""
        return self.latest.agg(*kpi_aggs())

    def ranking(self) -> DataFrame:
        """Rank provinces for the table below the map. Stored names are not validated, so cardinality is unbounded."""
        return with_global_row_number(
            self.latest, risk_sort_order(), "risk_rank"
        ).select(
            "province",
            col("risk_rank").cast("int"),
            "risk_score",
            "flood_rate",
            "flood_events",
            "sample_count",
            "rainfall_mm_mean",
            "water_level_m_mean",
            "event_start",
            "event_end",
            "detected_at",
        )

    def map_points(self) -> DataFrame:
        """Return a styled point per province whose latest record has coordinates, with no fallback to older records."""
        points = self.latest.dropna(subset=["lon", "lat"]).select(
            "province", "risk_score", "flood_rate", "lon", "lat"
        )
        return with_map_centre(points.withColumns(province_style(col("risk_score"))))

    def tables(self) -> dict[str, DataFrame]:
        """Return all of the page's DataFrames, keyed by name."""
        return {
            "headline": self.headline(),
            "map_points": self.map_points(),
            "ranking": self.ranking(),
        }


def rankings_from_snapshots(files: DataFrame) -> DataFrame:
    """Rank provinces in each output folder's latest snapshot, as served when the risk table is unavailable.

    A folder whose latest snapshot is unusable yields no rows. Each window partition is bounded by one file's size.
    """
    latest_files = files.join(
        materialize_and_broadcast_if_small(get_latest_snapshots(files).select("path")),
        "path",
        "left_semi",
    )
    records = extract_snapshot_features(
        latest_files, complete_only=True
    ).withColumnsRenamed({"x": "lon", "y": "lat"})
    return get_latest_records(records, ["path", "province"]).select(
        folder_name(col("path")).alias("folder"),
        "path",
        "province",
        row_number()
        .over(Window.partitionBy("path").orderBy(*risk_sort_order()))
        .alias("risk_rank"),
        "risk_score",
        "flood_rate",
        "sample_count",
        "detected_at",
    )
