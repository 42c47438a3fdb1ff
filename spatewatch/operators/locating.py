"""Joins against the centroid lookup table. Province names must match exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from spatewatch.operators.joins import broadcast_if_small
from spatewatch.workspace import materialize_with_metrics


def with_centroid(
    df: DataFrame, centroids: DataFrame, lon_col: str = "lon", lat_col: str = "lat"
) -> DataFrame:
    """Add the province centroid as ``lon_col`` and ``lat_col``, dropping unmatched rows."""
    lookup = centroids.select(
        "province", col("lon").alias(lon_col), col("lat").alias(lat_col)
    )
    return df.drop(lon_col, lat_col).join(broadcast_if_small(lookup), "province")


def filter_known_provinces(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Keep rows whose province is in the centroid lookup."""
    return df.join(broadcast_if_small(centroids.select("province")), "province")


def with_located_flag(
    df: DataFrame, centroids: DataFrame, province_col: str = "province"
) -> DataFrame:
    """Add an ``is_located`` flag for whether ``province_col`` matches the centroid lookup, keeping all rows."""
    lookup = centroids.select(
        col("province").alias(province_col), lit(True).alias("is_located")
    )
    return df.join(broadcast_if_small(lookup), province_col, "left").fillna(
        False, ["is_located"]
    )


def with_map_centre(points: DataFrame) -> DataFrame:
    """Add ``center_lon`` and ``center_lat``, the mean position of all the points."""
    materialized, centre = materialize_with_metrics(
        points, center_lon=avg("lon"), center_lat=avg("lat")
    )
    return materialized.withColumns(
        {name: lit(value).cast("double") for name, value in centre.items()}
    )
