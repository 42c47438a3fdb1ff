"""Risk table maintenance: upserts of current records, compaction, export and recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, when

from spatewatch.operators.history import RECORD_KEYS, RUN_ROW_KEYS, get_latest_records
from spatewatch.schemas import RISK_RECORD_SCHEMA
from spatewatch.sinks.risk_table import RiskStore
from spatewatch.sinks.snapshots import SNAPSHOT_DOCUMENT, snapshot_documents
from spatewatch.sinks.tables import VersionedTable
from spatewatch.sources.snapshots import (
    extract_snapshot_features,
    with_wgs84_coordinates,
)
from spatewatch.workspace import materialize_with_metrics

_RUN_KEY_SCHEMA = {"source_dataset": "string", "detected_at": "timestamp"}


def current_risk_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, RISK_RECORD_SCHEMA)


def upsert_current_risk(table: VersionedTable, records: DataFrame) -> None:
    """Upsert each province's latest record. Stored and incoming rows are ranked together, so replays are idempotent."""
    incoming = records.dropna(subset=["province", "detected_at"])
    table.replace(get_latest_records(table.read().unionByName(incoming), ["province"]))


def with_merge_action(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add ``merge_action``: whether each record was inserted, updated by a later run, or kept since ``before``."""
    previous = before.select("province", col("detected_at").alias("detected_before"))
    action = when(isnull("detected_before"), "inserted").when(
        expr("detected_at > detected_before"), "updated"
    )
    return after.join(previous, "province", "left").select(
        *RISK_RECORD_SCHEMA, action.otherwise("kept").alias("merge_action")
    )


def compact_history(records: DataFrame, path: str) -> VersionedTable:
    """Write the latest version of each record to a separate table, with a ``versions`` count."""
    table = VersionedTable(
        records.sparkSession, path, {**RISK_RECORD_SCHEMA, "versions": "bigint"}
    )
    table.replace(get_latest_records(records, RECORD_KEYS, count_as="versions"))
    return table


def export_snapshots(records: DataFrame, path: str) -> VersionedTable:
    """Write one GeoJSON document per run. Runs may share a file name, so the table is keyed by run."""
    table = VersionedTable(
        records.sparkSession, path, {**_RUN_KEY_SCHEMA, **SNAPSHOT_DOCUMENT}
    )
    table.replace(
        snapshot_documents(
            records.dropna(subset=list(_RUN_KEY_SCHEMA)), list(_RUN_KEY_SCHEMA)
        )
    )
    return table


def recover_from_snapshots(
    files: DataFrame, store: RiskStore, utm: bool = False
) -> DataFrame:
    """Append the snapshot records missing from ``store``, and return them with their source file's ``path``.

    Existing rows are never modified and the append is atomic, so rerunning the job after
    a success or a crash creates no duplicates.
    """
    store.create()
    keys = list(RUN_ROW_KEYS)
    features = with_wgs84_coordinates(
        extract_snapshot_features(files, complete_only=True), utm
    ).dropna(subset=keys)
    first_occurrence = F.min(
        struct(
            "path",
            "feature_no",
            *(name for name in RISK_RECORD_SCHEMA if name not in keys)
        )
    )
    candidates = (
        features.groupBy(*keys)
        .agg(first_occurrence.alias("found"))
        .select(*keys, "found.*")
    )
    missing_records = candidates.join(
        store.read().select(*keys).distinct(), keys, "left_anti"
    )
    recovered, metrics = materialize_with_metrics(
        missing_records.select(*RISK_RECORD_SCHEMA, "path"), rows=count("*")
    )
    if metrics["rows"]:
        store.append(recovered)
    return recovered
