"""Batch risk scoring based on each province's metric means relative to other provinces."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from spatewatch.functions.numeric import min_max_scaled, weighted_score
from spatewatch.operators.locating import (
    filter_known_provinces,
    with_centroid,
    with_located_flag,
)
from spatewatch.operators.ranking import is_high_risk, risk_sort_order
from spatewatch.operators.totals import with_means

DEFAULT_MIN_SAMPLES = 300

# Weight of each factor in the province risk score.
PROVINCE_WEIGHTS = {
    "water": 0.40,
    "rainfall": 0.30,
    "flood_rate": 0.20,
    "humidity": 0.10,
}

_SCALED_MEANS = {
    "water": "water_level_m_mean",
    "rainfall": "rainfall_mm_mean",
    "humidity": "humidity_percent_mean",
}
_TERMS = {
    "water": "water_term",
    "rainfall": "rainfall_term",
    "flood_rate": "flood_term",
    "humidity": "humidity_term",
}


def with_score_factors(
    totals: DataFrame, min_samples: int | Column, per: Sequence[str] = ()
) -> DataFrame:
    """Keep provinces with at least ``min_samples`` readings, and add their means and score factors.

    Means are min-max scaled across these provinces within each ``per`` group. Provinces without
    a centroid are included. ``totals`` is read twice, so it should be materialized.
    """
    provinces = with_means(totals.filter(col("sample_count") >= min_samples))
    bounds = struct(
        *(
            expr(f"struct(min({mean}) AS low, max({mean}) AS high) AS {name}")
            for name, mean in _SCALED_MEANS.items()
        )
    ).alias("bounds")
    if per:
        provinces_with_bounds = provinces.join(
            provinces.groupBy(*per).agg(bounds), list(per)
        )
    else:
        provinces_with_bounds = provinces.withColumn(
            "bounds", provinces.agg(bounds).scalar()
        )
    factors = {
        name: min_max_scaled(
            col(mean), col(f"bounds.{name}.low"), col(f"bounds.{name}.high")
        )
        for name, mean in _SCALED_MEANS.items()
    }
    return provinces_with_bounds.withColumns(factors).drop("bounds")


def province_score(weights: Mapping[str, float] = PROVINCE_WEIGHTS) -> Column:
    """Build the weighted score expression over the output of ``with_score_factors``."""
    return weighted_score(weights, {name: col(name) for name in weights})


def score_provinces(
    totals: DataFrame,
    centroids: DataFrame,
    min_samples: int | Column = DEFAULT_MIN_SAMPLES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return provinces that have enough samples and a centroid, with ``risk_score``, ``lon`` and ``lat`` added.

    Provinces without a centroid are dropped after scaling, so they still affect the other scores.
    """
    return with_centroid(
        with_score_factors(totals, min_samples, per).withColumn(
            "risk_score", province_score()
        ),
        centroids,
    )


def explain_scores(
    totals: DataFrame, centroids: DataFrame, min_samples: int = DEFAULT_MIN_SAMPLES
) -> DataFrame:
    """Break down each province's score by factor, and report why any province is excluded from the map."""
    scored = with_located_flag(
        with_score_factors(totals, min_samples), centroids
    ).select(
        "province",
        "sample_count",
        when(col("is_located"), "published").otherwise("no_centroid").alias("outcome"),
        *(
            (col(factor) * PROVINCE_WEIGHTS[factor]).alias(term)
            for factor, term in _TERMS.items()
        ),
        province_score().alias("risk_score"),
    )
    below_min_samples = totals.filter(col("sample_count") < min_samples).select(
        "province", "sample_count", lit("too_few").alias("outcome")
    )
    return scored.unionByName(below_min_samples, allowMissingColumns=True)


def build_weight_scenarios() -> dict[str, Mapping[str, float]]:
    """Build an equal-weight scenario and renormalized leave-one-out variants of the default weights."""
    scenarios = {"equal": dict.fromkeys(PROVINCE_WEIGHTS, 1 / len(PROVINCE_WEIGHTS))}
    for excluded in PROVINCE_WEIGHTS:
        weights = {
            name: weight
            for name, weight in PROVINCE_WEIGHTS.items()
            if name != excluded
        }
        scenarios[f"no_{excluded}"] = {
            name: weight / sum(weights.values()) for name, weight in weights.items()
        }
    return scenarios


def rank_weight_scenarios(
    totals: DataFrame,
    centroids: DataFrame,
    scenarios: Mapping[str, Mapping[str, float]],
    min_samples: int = DEFAULT_MIN_SAMPLES,
) -> DataFrame:
    """Score and rank the mapped provinces under the default weights and under each scenario."""
    provinces = filter_known_provinces(
        with_score_factors(totals, min_samples), centroids
    ).dropna(subset=list(PROVINCE_WEIGHTS))
    scenario_scores = [
        struct(lit(name).alias("scenario"), province_score(weights).alias("risk_score"))
        for name, weights in {**scenarios, "default": PROVINCE_WEIGHTS}.items()
    ]
    ranked = provinces.select(
        "province", "flood_rate", inline(array(*scenario_scores))
    ).withColumn(
        "risk_rank",
        row_number().over(Window.partitionBy("scenario").orderBy(*risk_sort_order())),
    )
    default_rank = F.max(when(col("scenario") == "default", col("risk_rank")))
    return ranked.select(
        "scenario",
        "province",
        "risk_score",
        "risk_rank",
        (default_rank.over(Window.partitionBy("province")) - col("risk_rank")).alias(
            "places_gained"
        ),
        is_high_risk("risk_score").alias("high_risk"),
    )
