"""Queries that export, validate, read and recover from GeoJSON snapshots."""

from pyspark.sql import DataFrame, SparkSession

from spatewatch.plans.province_page import rankings_from_snapshots
from spatewatch.plans.upkeep import export_snapshots, recover_from_snapshots
from spatewatch.queries.inputs import Inputs
from spatewatch.sinks.risk_table import RiskTable
from spatewatch.sinks.snapshots import write_feature_lines
from spatewatch.sources.snapshots import (
    check_snapshots,
    get_latest_snapshots,
    extract_snapshot_features,
    with_wgs84_coordinates,
)
from spatewatch.workspace import make_temp_path


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run in the risk table as a GeoJSON document."""
    return export_snapshots(
        Inputs(spark, data_dir).records, make_temp_path(spark, "snapshot-export")
    ).read()


def snapshot_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full risk table as newline-delimited GeoJSON, a GIS-compatible format with no size limit."""
    output_dir = make_temp_path(spark, "feature-lines")
    write_feature_lines(Inputs(spark, data_dir).records, output_dir)
    return spark.read.text(output_dir).withColumnRenamed("value", "feature")


def snapshot_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each snapshot is readable and has the columns required by the province page."""
    return check_snapshots(_files(spark, data_dir))


def snapshot_features_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of all readable snapshots as one typed DataFrame."""
    return extract_snapshot_features(_files(spark, data_dir))


def snapshot_newest_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot to serve from each output directory and flag the latest overall."""
    return get_latest_snapshots(_files(spark, data_dir))


def snapshot_folder_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province ranking from the latest snapshot in each output directory."""
    return rankings_from_snapshots(_files(spark, data_dir))


def snapshot_points_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot points as longitude and latitude for files in degrees or Web Mercator."""
    return _extract_snapshot_points(_files(spark, data_dir), utm=False)


def snapshot_points_reprojected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot points as longitude and latitude, including points reprojected from any UTM zone."""
    return _extract_snapshot_points(_files(spark, data_dir), utm=True)


def snapshot_recovery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the risk table from the snapshots and return the recovered records."""
    risk_table = RiskTable(spark, make_temp_path(spark, "repaired-risk"))
    risk_table.load(Inputs(spark, data_dir).table("risk_history"))
    return recover_from_snapshots(_files(spark, data_dir), risk_table)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("snapshot_files")


def _extract_snapshot_points(files_df: DataFrame, utm: bool) -> DataFrame:
    points_df = with_wgs84_coordinates(
        extract_snapshot_features(files_df).dropna(subset=["x", "y"]), utm
    )
    return points_df.select(
        "path", "feature_no", "province", "risk_score", "source_srid", "lon", "lat"
    )
