"""Regions: neighbouring provinces that are at high risk on the same day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, sequence

from spatewatch.functions.geo import great_circle_km, to_cartesian_km
from spatewatch.operators.ranking import is_high_risk
from spatewatch.workspace import materialize, materialize_with_metrics

DEFAULT_LINK_KM = 150.0


def find_nearby_pairs(centroids: DataFrame, max_km: float) -> DataFrame:
    """Return all (``province``, ``neighbour``) pairs at most ``max_km`` apart, including self-pairs.

    Centroids are bucketed into a 3D grid with that cell size, and only those in the same or adjacent
    cells are compared. This also works at the poles and across the antimeridian.
    """
    axes = ("cube_x", "cube_y", "cube_z")
    position = to_cartesian_km(col("lon"), col("lat"))
    grid_cells = centroids.withColumns(
        {axis: floor(km / max(max_km, 1.0)) for axis, km in zip(axes, position)}
    )
    neighbour_cells = grid_cells.withColumnsRenamed(
        {"province": "neighbour", "lon": "other_lon", "lat": "other_lat"}
    )
    for axis in axes:
        neighbour_cells = neighbour_cells.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    distance = great_circle_km(
        col("lon"), col("lat"), col("other_lon"), col("other_lat")
    )
    return (
        grid_cells.join(neighbour_cells, list(axes))
        .filter(distance <= max_km)
        .select("province", "neighbour")
    )


def find_connected_regions(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Set each province's ``region`` to the lexicographically smallest name in its connected component.

    ``edges`` must contain both directions of every edge and a self-loop for each province. Each
    iteration assigns a province the minimum label among its neighbours and the province its current
    label points to. This pointer jumping speeds up convergence on long chains. Iteration stops when
    no label changes.
    """
    edges = materialize(edges)
    labels = edges.groupBy(*group_keys, "province").agg(
        F.min("neighbour").alias("region")
    )
    while True:
        edges_with_shortcuts = edges.unionByName(
            labels.withColumnRenamed("region", "neighbour")
        )
        candidate_labels = edges_with_shortcuts.join(
            labels.withColumnRenamed("province", "neighbour"),
            [*group_keys, "neighbour"],
        )
        updated_labels = candidate_labels.groupBy(*group_keys, "province").agg(
            F.min("region").alias("region"),
            expr("min(if(province = neighbour, region, NULL)) AS before"),
        )
        labels, stats = materialize_with_metrics(
            updated_labels, changes=expr("count_if(region != before)")
        )
        labels = labels.drop("before")
        if not stats["changes"]:
            return labels


def find_high_risk_regions(
    daily_scores: DataFrame, centroids: DataFrame, max_km: float = DEFAULT_LINK_KM
) -> DataFrame:
    """Return one row per day and high-risk province, with its region's name, size and flood event count."""
    high_risk = materialize(
        daily_scores.filter(is_high_risk("risk_score")).select(
            "event_date", "province", "risk_score", "flood_events"
        )
    )
    edges = (
        high_risk.select("event_date", "province")
        .join(find_nearby_pairs(centroids, max_km), "province")
        .join(
            high_risk.select("event_date", col("province").alias("neighbour")),
            ["event_date", "neighbour"],
        )
    )
    region_window = Window.partitionBy("event_date", "region")
    return high_risk.join(
        find_connected_regions(edges, ["event_date"]), ["event_date", "province"]
    ).select(
        "event_date",
        "province",
        "risk_score",
        "region",
        count("*").over(region_window).cast("int").alias("region_size"),
        F.sum("flood_events").over(region_window).alias("region_flood_events"),
    )
