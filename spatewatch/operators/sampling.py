"""Deterministic uniform sampling.

Each row gets a pseudorandom sampling key from its ``row_id``, and a sample is the rows with the smallest keys.
Sorting a whole day to find them would put that day into one task. Instead, the group size gives a
threshold for pre-filtering the keys, so little more than the sample is ever shuffled
(Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from spatewatch.functions.draws import DEFAULT_SEED, uniform_draw
from spatewatch.operators.joins import broadcast_if_small, estimated_bytes_agg
from spatewatch.workspace import materialize_with_metrics


def sample_exact_per_group(
    df: DataFrame,
    populations_df: DataFrame,
    size: int,
    seed: int = DEFAULT_SEED,
    margin: float = 8.0,
) -> DataFrame:
    """Sample ``size`` rows per group, or all rows of a smaller group, and add the group's ``population``.

    ``populations_df`` has the keys and row count of each group. The first attempt oversamples by
    ``margin`` standard deviations. If a group still has too few rows, each retry doubles the
    number of candidates, so the margin never affects the result.
    """
    keys = [name for name in populations_df.columns if name != "population"]
    materialized_df, group_metrics = materialize_with_metrics(
        populations_df,
        size=estimated_bytes_agg(populations_df),
        wanted=expr(f"coalesce(sum(least(population, {size})), 0)"),
        smallest=F.min("population"),
        largest=F.max("population"),
    )
    groups_df = broadcast_if_small(materialized_df, group_metrics["size"])
    sampling_key = _sampling_key(seed)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(sampling_key, "row_id"))
    num_candidates = size + margin * (math.sqrt(size) + 1)
    while True:
        # The first filter depends only on row_id, so Spark pushes it down ahead of parsing.
        candidates_df = df.filter(
            sampling_key * group_metrics["smallest"] < num_candidates
        ).join(groups_df, keys)
        ranked_df = candidates_df.filter(
            sampling_key * col("population") < num_candidates
        ).withColumn("place", rank)
        sample_df, sample_metrics = materialize_with_metrics(
            ranked_df.filter(col("place") <= size).drop("place"), rows=count("*")
        )
        if (
            sample_metrics["rows"] >= group_metrics["wanted"]
            or num_candidates >= group_metrics["largest"]
        ):
            return sample_df
        num_candidates *= 2


def sample_by_fraction(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a Bernoulli sample, keeping each row independently with probability ``fraction``."""
    return df.filter(_sampling_key(seed) < fraction)


def _sampling_key(seed: int) -> Column:
    return uniform_draw(col("row_id"), "sample", seed)
