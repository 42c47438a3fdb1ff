"""Source fallback for the pages: try the risk table, then the latest snapshot, then recompute from observations."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spatewatch.failures import describe_failure
from spatewatch.operators.history import (
    DEFAULT_LOOKBACK_DAYS,
    lookback_start,
    get_latest_records,
    filter_by_lookback,
)
from spatewatch.plans.province_page import ProvincePage
from spatewatch.plans.risk_run import RunSettings, score_dataset
from spatewatch.schemas import RISK_RECORD_SCHEMA, MissingColumnsError
from spatewatch.sources import snapshots
from spatewatch.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

Opener = Callable[[], DataFrame]


class NoSourceError(RuntimeError):
    """None of the sources could be read."""


@dataclass(frozen=True)
class LoadedRisk:
    """Risk data loaded from a source, deduplicated to the latest record per province."""

    source: str
    latest: DataFrame
    row_count: int
    province_count: int
    snapshot_path: str | None = None
    missing_columns: tuple[str, ...] = ()

    @classmethod
    def read(
        cls, source: str, records: DataFrame, **metadata: str | tuple[str, ...]
    ) -> "LoadedRisk":
        """Evaluate ``records`` eagerly, so that a broken source fails here rather than when the page renders."""
        latest, metrics = materialize_with_metrics(
            get_latest_records(records, ["province"], count_as="records"),
            rows=F.sum("records"),
            provinces=count("province"),
        )
        return cls(
            source,
            latest.drop("records"),
            metrics["rows"] or 0,
            metrics["provinces"],
            **metadata,
        )

    def page(self) -> ProvincePage:
        """Build the province page. Raise ``MissingColumnsError`` if the source lacks a required column."""
        if self.missing_columns:
            raise MissingColumnsError(
                f"The snapshot {self.snapshot_path}", self.missing_columns
            )
        return ProvincePage(self.latest)


Source = Callable[[], LoadedRisk]


def make_table_source(
    read_since: Callable[[datetime], DataFrame],
    now: datetime,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> Source:
    """Create a source for recent risk table records. ``read_since`` receives the start of the lookback window."""
    since = lookback_start(now, lookback_days)
    return lambda: LoadedRisk.read(
        "database", filter_by_lookback(read_since(since), now, lookback_days)
    )


def make_snapshot_source(
    read_files: Opener, pattern: str = snapshots.SNAPSHOT_PATTERN
) -> Source:
    """Create a source for all features of the latest snapshot.

    It never falls back to an older snapshot, which would present stale data as current.
    """

    def load() -> LoadedRisk:
        files = read_files()
        path = snapshots.get_latest_snapshot_path(files, pattern)
        if path is None:
            raise FileNotFoundError("There is no snapshot")
        latest_file = materialize(files.filter(col("path") == path))
        validation = snapshots.check_snapshots(latest_file, pattern).first()
        if validation.status == "unreadable":
            raise ValueError(f"The snapshot {path} is unreadable")
        features = snapshots.extract_snapshot_features(latest_file, pattern=pattern)
        records = snapshots.with_wgs84_coordinates(features, utm=True).select(
            *RISK_RECORD_SCHEMA
        )
        return LoadedRisk.read(
            "geojson",
            records,
            snapshot_path=path,
            missing_columns=tuple(validation.missing_columns),
        )

    return load


def make_dataset_source(
    read_dataset: Opener,
    centroids: DataFrame,
    dataset_name: str,
    settings: RunSettings,
    now: datetime,
) -> Source:
    """Create a source that recomputes scores from the observations without publishing them."""
    return lambda: LoadedRisk.read(
        "csv",
        score_dataset(read_dataset(), centroids, dataset_name, settings).records(now),
    )


def load_with_fallback(sources: Iterable[Source]) -> LoadedRisk:
    """Try the sources in order, skipping missing or failing ones. An empty result does not trigger a fallback."""
    failures = []
    for load in sources:
        try:
            return load()
        except Exception as exc:
            failures.append(describe_failure(exc))
            log.warning("Skipping a risk source. %s", failures[-1])
    raise NoSourceError(
        f"No risk source works: {'; '.join(failures) or 'none is configured'}"
    )
