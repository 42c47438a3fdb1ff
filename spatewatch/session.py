"""SparkSession setup with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Cluster and caller settings take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A reading compresses to about 12 bytes, so even 1 MB of a small dataset justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the default INT96, this type has min/max statistics, so lookback filters can skip old row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    session_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("spatewatch").config(map=session_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in session_settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
