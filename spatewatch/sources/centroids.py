"""Lookup table from province name to centroid coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spatewatch.schemas import POINT_SCHEMA, require_columns
from spatewatch.sources.datasets import read_rows
from spatewatch.workspace import create_report_df

CENTROID_SCHEMA = {"province": "string", **POINT_SCHEMA}

# Default Thai province centroids as (name, longitude, latitude), used when no lookup is provided.
BUILT_IN_CENTROIDS = (
    ("Ayutthaya", 100.5686, 14.3532),
    ("Bangkok", 100.5018, 13.7563),
    ("Chiang Mai", 98.9853, 18.7883),
    ("Chiang Rai", 99.8406, 19.9105),
    ("Khon Kaen", 102.8350, 16.4419),
    ("Nakhon Ratchasima", 102.0978, 14.9799),
    ("Nakhon Sawan", 100.1372, 15.7047),
    ("Nakhon Si Thammarat", 99.9631, 8.4304),
    ("Nan", 100.7715, 18.7756),
    ("Pathum Thani", 100.5250, 14.0208),
    ("Phrae", 100.1417, 18.1459),
    ("Songkhla", 100.5997, 7.2003),
    ("Sukhothai", 99.8220, 17.0056),
    ("Surat Thani", 99.3334, 9.1401),
    ("Ubon Ratchathani", 104.8572, 15.2448),
)


def read_centroids(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read centroids from a Parquet or CSV dataset with one row per province, defaulting to the built-in lookup."""
    if path is None:
        return create_report_df(
            spark,
            [dict(zip(CENTROID_SCHEMA, row)) for row in BUILT_IN_CENTROIDS],
            CENTROID_SCHEMA,
        )
    lookup_df = require_columns(
        read_rows(spark, path), CENTROID_SCHEMA, "The centroid lookup"
    )
    return lookup_df.select(
        *(col(name).cast(data_type) for name, data_type in CENTROID_SCHEMA.items())
    )
