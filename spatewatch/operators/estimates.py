"""Statistics from sketches, bitmaps and samples, whose per-group cost does not grow with row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    explode,
    expr,
    hour,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    substring,
)

from spatewatch.functions.draws import DEFAULT_SEED
from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.locating import filter_known_provinces
from spatewatch.operators.sampling import sample_by_fraction
from spatewatch.schemas import METRICS

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_metric_quantiles(events: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Compute exact count, min and max, and percentiles within ``1 / accuracy`` rank error, per province and metric."""
    metric_aggs = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            F.min(metric).alias("min_value"),
            percentile_approx(metric, list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max(metric).alias("max_value"),
        )
        for metric in METRICS
    ]
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        events.groupBy("province")
        .agg(array(*metric_aggs).alias("metrics"))
        .select("province", inline("metrics"))
        .filter("value_count > 0")
        .select(
            "province",
            "metric",
            "value_count",
            "min_value",
            *quantile_cols,
            "max_value",
        )
    )


def count_reporting_minutes(readings: DataFrame, centroids: DataFrame) -> DataFrame:
    """Count the distinct minutes in which each known province reported, per month and overall (``all``).

    Each hour's minutes are stored in a 64-bit bitmap, which is mergeable like a sketch but exact.
    """
    hourly_df = (
        filter_known_provinces(readings, centroids)
        .groupBy("province", "obs_date", hour("observed_at"))
        .agg(
            count("*").alias("readings"),
            expr("bit_or(shiftleft(1L, minute(observed_at))) AS minutes"),
        )
    )
    month = substring(col("obs_date").cast("string"), 1, 7)
    return (
        hourly_df.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("province", "period")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum(bit_count("minutes")).alias("approx_minutes"),
        )
    )


def estimate_means_from_sample(
    observations: DataFrame,
    centroids: DataFrame,
    share: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate means and standard errors per known province. Sampling runs first, so only sampled rows are parsed."""
    metrics = ("rainfall_mm", "water_level_m")
    estimates = (
        valid_readings(sample_by_fraction(observations, share, seed))
        .groupBy("province")
        .agg(
            count("*").alias("sampled_count"),
            avg("is_flood").alias("flood_rate"),
            *(avg(metric).alias(f"{metric}_mean") for metric in metrics),
            *(
                (stddev_samp(metric) / sqrt(count("*"))).alias(f"{metric}_se")
                for metric in metrics
            ),
        )
    )
    return (
        centroids.select("province")
        .join(estimates, "province", "left")
        .fillna(0, ["sampled_count"])
    )
