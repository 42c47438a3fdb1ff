"""Approximate statistics computed from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from spatewatch.operators.estimates import (
    estimate_metric_quantiles,
    count_reporting_minutes,
    estimate_means_from_sample,
)
from spatewatch.queries.inputs import Inputs


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of each metric per province, for setting alert thresholds."""
    return estimate_metric_quantiles(Inputs(spark, data_dir).events)


def approx_reporting_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reporting minutes per province, a coverage metric that duplicates cannot inflate."""
    inputs = Inputs(spark, data_dir)
    return count_reporting_minutes(inputs.readings, inputs.centroids)


def approx_province_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the means of the score inputs from a 10% sample, with standard errors."""
    inputs = Inputs(spark, data_dir)
    return estimate_means_from_sample(inputs.observations, inputs.centroids, share=0.1)
