"""Cluster events into weather regimes using k-means with fixed initial centers.

MLlib's ``KMeans`` chooses its own initial centers, so its cluster IDs are arbitrary. Initializing
along the diagonal keeps the regimes ordered from calm to severe and makes runs comparable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from spatewatch.models.weather import scaled_weather
from spatewatch.workspace import create_report_df

_CENTRE_COLUMNS = {
    "center_rainfall": "rainfall",
    "center_water": "water",
    "center_humidity": "humidity",
}
_REGIME_SCHEMA = {
    "regime": "int",
    **dict.fromkeys(_CENTRE_COLUMNS, "double"),
    "event_count": "bigint",
    "flood_rate": "double",
}


def cluster_regimes(
    events: DataFrame, num_regimes: int = 4, num_iterations: int = 10
) -> DataFrame:
    """Cluster events by scaled rainfall, water level and humidity, with one aggregation per iteration.

    An empty cluster keeps its previous center.
    """
    centers = [
        [(index + 0.5) / num_regimes] * len(_CENTRE_COLUMNS)
        for index in range(num_regimes)
    ]
    aggs = [
        expr("count(*) AS event_count"),
        avg("is_flood").alias("flood_rate"),
        *(avg(feature).alias(name) for name, feature in _CENTRE_COLUMNS.items()),
    ]
    clusters = {}
    with scaled_weather(events) as weather:
        for _ in range(num_iterations):
            cluster_rows = (
                _with_nearest_regime(weather.points, centers)
                .groupBy("regime")
                .agg(*aggs)
                .collect()
            )
            clusters = {cluster.regime: cluster.asDict() for cluster in cluster_rows}
            for regime, cluster in clusters.items():
                centers[regime - 1] = [cluster[name] for name in _CENTRE_COLUMNS]
    rows = [
        clusters.get(
            regime,
            {"regime": regime, **dict(zip(_CENTRE_COLUMNS, center)), "event_count": 0},
        )
        for regime, center in enumerate(centers, 1)
    ]
    return create_report_df(events.sparkSession, rows, _REGIME_SCHEMA)


def _with_nearest_regime(
    points: DataFrame, centers: Sequence[Sequence[float]]
) -> DataFrame:
    """Add ``regime``, the 1-based index of the nearest center. Ties go to the lowest index."""

    def squared_distance_sql(center: Sequence[float]) -> str:
        diffs = (
            f"({feature} - {coordinate!r}D)"
            for feature, coordinate in zip(_CENTRE_COLUMNS.values(), center)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = {
        f"to_{regime}": expr(squared_distance_sql(center))
        for regime, center in enumerate(centers, 1)
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN {regime}" for regime, name in enumerate(distances, 1)
    )
    nearest_regime = expr(
        f"CASE least(double('Infinity'), {', '.join(distances)}) {when_clauses} END"
    )
    return points.withColumns(distances).withColumn("regime", nearest_regime)
