"""Parquet tables with atomic commits.

Spark writes each change to a hidden staging directory inside the table, and a single rename
commits it. Readers never see partial output from a failed job. Committed files are never
rewritten or deleted, so a DataFrame read from a table stays valid across later commits.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from spatewatch.filesystem import FileSystem, base_name, literal_glob
from spatewatch.operators.spreading import repartition_by_keys
from spatewatch.schemas import SchemaSpec, to_ddl
from spatewatch.workspace import materialize, materialize_with_metrics, create_report_df


class ParquetTable:
    """A directory of Parquet files with an explicit schema, optionally partitioned by a date column.

    Set ``small_days`` only if every partition fits in one file, e.g. with a few rows per province.
    ``sorted_by`` sets the sort columns for each file in a partition, so filters on them can skip pages.
    ``derive`` adds derived columns just before the write, which keeps them out of the shuffle and sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: SchemaSpec,
        by_date: str | None = None,
        small_days: bool = False,
        sorted_by: Sequence[str] = (),
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = schema
        self.by_date = by_date
        self.small_days = small_days
        self.sorted_by = sorted_by
        self.derive = derive
        self._files = FileSystem(spark, self.path)

    def stage(self, rows: DataFrame, dealt: bool = False) -> str:
        """Write ``rows`` to a staging directory hidden from readers and return its path.

        Set ``dealt`` to skip the shuffle when the rows are already evenly range-partitioned by date.
        """
        staging_dir = f"{self.path}/_pending-{uuid.uuid4().hex}"
        if self.by_date:
            if not dealt:
                # Rebalancing writes a small partition to one file and splits a large one across tasks.
                rows = (
                    repartition_by_keys(rows, [self.by_date])
                    if self.small_days
                    else rows.hint("rebalance", self.by_date)
                )
            rows = rows.sortWithinPartitions(self.by_date, *self.sorted_by)
        enriched_df = self.derive(rows) if self.derive else rows
        typed_df = enriched_df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.layout.items()
            )
        )
        typed_df.write.parquet(staging_dir, partitionBy=self.by_date)
        return staging_dir

    def _read(self, paths: Iterable[str]) -> DataFrame:
        patterns = [literal_glob(path) for path in paths]
        if not patterns:
            return create_report_df(self.spark, [], self.layout).limit(0)
        reader = self.spark.read.schema(to_ddl(self.layout)).option(
            "basePath", self.path
        )
        return reader.parquet(*patterns).select(*self.layout)


class AppendTable(ParquetTable):
    """An append-only table with one ``batch=ID`` directory per append, readable by any Parquet reader."""

    def exists(self) -> bool:
        """Return whether any append has committed. A failed first append leaves a directory but no batch."""
        return bool(self._files.find(self.path, "batch=*"))

    def append(self, rows: DataFrame, change_id: str | None = None) -> None:
        """Append ``rows``, skipping the write if ``change_id`` has already been committed."""
        self._append_as(rows, self.batch_name(change_id))

    def batch_name(self, change_id: str | None) -> str:
        return str(uuid.uuid4()) if change_id is None else _to_path_safe_id(change_id)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only the partitions for the given days."""
        if days is None:
            return self._read([self.path] if self.exists() else [])
        partition_values = ",".join(map(str, days))
        return self._read(
            self._files.find(
                self.path, f"batch=*/{self.by_date}={{{partition_values}}}"
            )
            if partition_values
            else []
        )

    def _append_as(self, rows: DataFrame, batch_id: str, **stage_options: bool) -> None:
        """Commit ``rows`` as ``batch_id`` unless that batch already exists.

        Only the first append lists the table directory, so append cost does not grow with table size.
        """
        if not self._files.exists(marker_path := f"{self.path}/_appendable"):
            if self._files.find(self.path, "*.parquet"):
                raise ValueError(
                    f"{self.path} holds loose Parquet files, which readers would overlook after an append"
                )
            if self.by_date and self._files.find(self.path, "batch=*/*.parquet"):
                raise ValueError(
                    f"{self.path} is not partitioned by {self.by_date}; load its rows into a new table"
                )
            self._files.make_folder(marker_path)
        if not self._files.exists(batch_dir := f"{self.path}/batch={batch_id}"):
            self._files.rename(self.stage(rows, **stage_options), batch_dir)


@dataclass(frozen=True)
class _Manifest:
    """Commit metadata for a ``version``: its ``change`` ID and the current version of each date partition."""

    version: int = 0
    change: str | None = None
    days: dict[str, int] = field(default_factory=dict)


class VersionedTable(ParquetTable):
    """A table that commits each full or partition overwrite as a ``version=N`` directory.

    Reads use the latest version or, in a partitioned table, the latest version of each partition. The
    ``_newest`` file points to the latest version, whose manifest references the others, so reads and
    commits do not need to list older versions. Concurrent writers are not supported.
    """

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows, or only the partitions for the given days."""
        return self._read(self._current_folders(days))

    def newest_version(self) -> str:
        """Return the directory of the latest version.

        For an unpartitioned table, any Parquet reader can load all current rows from it.
        """
        return self._files.qualified(self._folder(self._manifest().version))

    def days(self) -> set[date]:
        """Return the dates of all partitions written so far, including empty ones."""
        return set(map(date.fromisoformat, self._manifest().days))

    def superseded(self) -> list[str]:
        """Return the directories that new reads no longer use, which can be deleted once in-flight reads finish.

        Age alone is not a safe criterion, because an old version may still hold current partitions.
        """
        existing_dirs = self._files.find(
            self.path, f"version=*/{self.by_date}=*" if self.by_date else "version=*"
        )
        return sorted(
            set(existing_dirs)
            - set(map(self._files.qualified, self._current_folders()))
        )

    def has_change(self, change_id: str) -> bool:
        """Return whether ``change_id`` has been committed, in which case its input must not be reapplied."""
        path_safe_id = _to_path_safe_id(change_id)
        return self._manifest().change == path_safe_id or self._files.exists(
            f"{self.path}/_changes/{path_safe_id}"
        )

    def replace(self, rows: DataFrame, change_id: str | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace_days(rows, self.days() if self.by_date else (), change_id)

    def replace_days(
        self, rows: DataFrame, days: Iterable[date], change_id: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``days``."""
        previous_manifest = self._manifest()
        staging_dir = self.stage(rows)
        written_days = set()
        if self.by_date:
            written_days = set(
                map(
                    _parse_partition_value,
                    self._files.find(staging_dir, f"{self.by_date}=*"),
                )
            )
            for day in set(map(str, days)) - written_days:
                self._files.make_folder(f"{staging_dir}/{self.by_date}={day}")
                written_days.add(day)
        version = previous_manifest.version + 1
        path_safe_id = None if change_id is None else _to_path_safe_id(change_id)
        manifest = _Manifest(
            version,
            path_safe_id,
            previous_manifest.days | dict.fromkeys(written_days, version),
        )
        self._files.write(
            f"{staging_dir}/_manifest.json", json.dumps(asdict(manifest)).encode()
        )
        if previous_manifest.change:
            self._files.make_folder(f"{self.path}/_changes/{previous_manifest.change}")
        self._files.rename(staging_dir, self._folder(version))
        self._files.write(f"{staging_dir}.newest", str(version).encode())
        self._files.rename(
            f"{staging_dir}.newest", f"{self.path}/_newest", replace=True
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` by ``keys``, rewriting only the partitions present in ``rows``."""
        if self.by_date:
            rows, metrics = materialize_with_metrics(
                rows, days=collect_set(self.by_date)
            )
            existing_df = self.read(metrics["days"])
        else:
            rows, existing_df = materialize(rows), self.read()
        self.replace_days(
            existing_df.join(rows, list(keys), "left_anti").unionByName(
                rows.select(*self.layout)
            ),
            (),
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _current_folders(self, days: Iterable[date] | None = None) -> list[str]:
        manifest = self._manifest()
        if not self.by_date:
            return [self._folder(manifest.version)] if manifest.version else []
        selected_days = (
            manifest.days
            if days is None
            else manifest.days.keys() & set(map(str, days))
        )
        return [
            f"{self._folder(manifest.days[day])}/{self.by_date}={day}"
            for day in selected_days
        ]

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. The ``_newest`` pointer can be stale if a job failed right after committing."""
        pointer_path = f"{self.path}/_newest"
        if self._files.exists(pointer_path):
            version = int(self._files.read(pointer_path))
        else:
            version = max(
                (
                    int(_parse_partition_value(path))
                    for path in self._files.find(self.path, "version=*")
                ),
                default=0,
            )
        while self._files.exists(self._folder(version + 1)):
            version += 1
        if self._files.exists(
            manifest_path := f"{self._folder(version)}/_manifest.json"
        ):
            return _Manifest(**json.loads(self._files.read(manifest_path)))
        return self._manifest_from_folders(version) if version else _Manifest()

    def _manifest_from_folders(self, version: int) -> _Manifest:
        """Build a manifest for a legacy table that has none, migrating its per-version change ID markers."""
        for marker_path in self._files.find(self.path, "version=*/_change-*"):
            self._files.make_folder(
                f"{self.path}/_changes/{base_name(marker_path).removeprefix('_change-')}"
            )
        partition_dirs = self._files.find(self.path, f"version=*/{self.by_date}=*")
        partition_versions = sorted(
            (
                _parse_partition_value(path),
                int(_parse_partition_value(path.rpartition("/")[0])),
            )
            for path in partition_dirs
        )
        return _Manifest(version, None, dict(partition_versions))


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _to_path_safe_id(change_id: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_OID, change_id))
