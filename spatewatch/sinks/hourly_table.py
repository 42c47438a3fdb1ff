"""An append-only readings table, indexed by hour to avoid full table scans."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, floor

from spatewatch.functions.times import epoch_second
from spatewatch.schemas import SchemaSpec
from spatewatch.sinks.tables import AppendTable
from spatewatch.workspace import materialize_with_metrics

_EPOCH = datetime(1970, 1, 1)
_MAX_PUSHDOWN_RANGES = 32


def materialize_with_hour_stats(
    readings_df: DataFrame,
) -> tuple[DataFrame, list[int], int]:
    """Materialize the readings and return them with their distinct epoch hours and row count."""
    hours = collect_set(floor(epoch_second(col("observed_at")) / 3600))
    materialized_df, metrics = materialize_with_metrics(
        readings_df, hours=hours, rows=count("*")
    )
    return materialized_df, metrics["hours"], metrics["rows"]


class HourlyTable(AppendTable):
    """A table partitioned by day and sorted by time, with an index of the hours in each batch and day.

    Each index entry is an empty directory ``_hours/DAY/BATCH.MASK``. Entries are created before the append
    commits, so the index may reference an uncommitted batch but never omits a committed one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: SchemaSpec):
        super().__init__(
            spark, path, schema, by_date="obs_date", sorted_by=["observed_at"]
        )
        if not self._files.exists(f"{self.path}/_hours") and self.exists():
            self._index_as_whole_days()

    def append(
        self,
        rows: DataFrame,
        change_id: str | None = None,
        hours: Collection[int] | None = None,
        dealt: bool = False,
    ) -> None:
        """Append ``rows``. If provided, ``hours`` must cover every row. See ``stage`` for ``dealt``."""
        if hours is None:
            rows, hours, _ = materialize_with_hour_stats(rows)
        batch_id = self.batch_name(change_id)
        for day, mask in _build_hour_masks(hours).items():
            self._files.make_folder(f"{self.path}/_hours/{day}/{batch_id}.{mask}")
        self._append_as(rows, batch_id, dealt=dealt)

    def read_hours(self, hours: Collection[int]) -> DataFrame:
        """Read all rows in the given epoch hours. The result may also include rows from the hours between them."""
        masks = {str(day): mask for day, mask in _build_hour_masks(hours).items()}
        candidate_dirs = set()
        for entry in self._find_any([f"_hours/{day}/*" for day in masks]):
            day, entry_name = entry.split("/")[-2:]
            batch_id, mask = entry_name.split(".")
            if int(mask) & masks[day]:
                candidate_dirs.add(f"batch={batch_id}/obs_date={day}")
        committed_dirs = self._find_any(candidate_dirs)
        return (
            self._read(committed_dirs).filter(_hour_range_predicate(hours))
            if committed_dirs
            else self._read([])
        )

    def _index_as_whole_days(self) -> None:
        """Backfill the index for legacy batches, marking all 24 hours because the actual hours are unknown."""
        with self._files.scratch_beside(f"{self.path}/_hours") as temp_dir:
            self._files.make_folder(index_dir := f"{temp_dir}/hours")
            for partition_dir in self._files.find(self.path, "batch=*/obs_date=*"):
                batch_id, day = (
                    segment.partition("=")[2]
                    for segment in partition_dir.split("/")[-2:]
                )
                self._files.make_folder(f"{index_dir}/{day}/{batch_id}.{2**24 - 1}")
            self._files.rename(index_dir, f"{self.path}/_hours")

    def _find_any(self, patterns: Collection[str]) -> list[str]:
        """Return the paths that match any of the glob patterns.

        Hadoop resolves each alternative containing a slash separately, which avoids listing the table directory.
        """
        return (
            self._files.find(self.path, "{" + ",".join(patterns) + "}")
            if patterns
            else []
        )


def _build_hour_masks(hours: Iterable[int]) -> dict[date, int]:
    """Group epoch hours into one bitmask per day."""
    masks = defaultdict(int)
    for hour in hours:
        masks[(_EPOCH + timedelta(hours=hour)).date()] |= 1 << hour % 24
    return masks


def _hour_range_predicate(hours: Collection[int]) -> Column:
    """Build a predicate that covers ``hours`` with a bounded number of time ranges, excluding the widest gaps.

    The ranges are pushed down to Parquet for page skipping.
    """
    sorted_hours = sorted(hours)
    widest_gaps = sorted(pairwise(sorted_hours), key=lambda gap: gap[0] - gap[1])[
        : _MAX_PUSHDOWN_RANGES - 1
    ]
    gaps = sorted(
        (prev_hour, next_hour)
        for prev_hour, next_hour in widest_gaps
        if next_hour - prev_hour > 1
    )
    first_hours = [sorted_hours[0], *(next_hour for _, next_hour in gaps)]
    last_hours = [*(prev_hour for prev_hour, _ in gaps), sorted_hours[-1]]

    def to_timestamp_literal(hour: int) -> str:
        return f"TIMESTAMP_NTZ '{_EPOCH + timedelta(hours=hour)}'"

    ranges = (
        (to_timestamp_literal(first), to_timestamp_literal(last + 1))
        for first, last in zip(first_hours, last_hours)
    )
    return expr(
        " OR ".join(
            f"observed_at >= {start} AND observed_at < {end}" for start, end in ranges
        )
    )
