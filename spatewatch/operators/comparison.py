"""Compare the two definitions of ``risk_score``: the batch score and the mean per-event score."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, row_number, when

from spatewatch.functions.numeric import weighted_mean
from spatewatch.operators.columns import alias_columns
from spatewatch.operators.events import (
    EventScale,
    merge_bounds_aggs,
    metric_bounds_aggs,
)
from spatewatch.operators.locating import filter_known_provinces
from spatewatch.operators.province_scores import DEFAULT_MIN_SAMPLES, score_provinces
from spatewatch.operators.ranking import is_high_risk
from spatewatch.operators.totals import DailyTotals, reading_totals_aggs, with_means
from spatewatch.operators.windows import DateWindow
from spatewatch.schemas import MEAN_COLUMNS, METRICS


def compare_batch_and_event_scores(
    readings: DataFrame,
    centroids: DataFrame,
    requested_window: DateWindow,
    min_samples: int = DEFAULT_MIN_SAMPLES,
) -> DataFrame:
    """Return both scores per province over the run's window, with their ranks and which of them is high risk.

    Both come from a single scan. Daily totals are also grouped by whether readings have humidity (making
    them events) and temperature, so each group's mean event score equals the score of its means.
    """
    presence_flags = isnotnull("humidity_percent").alias("has_humidity"), isnotnull(
        "temperature_c"
    ).alias("has_temperature")
    totals = readings.groupBy("province", "obs_date", *presence_flags).agg(
        *reading_totals_aggs(), *metric_bounds_aggs()
    )
    daily = DailyTotals.of_totals(totals)
    window = daily.effective_window(requested_window)
    batch_scores = score_provinces(daily.per_province(window), centroids, min_samples)
    return _rank_and_join_scores(
        batch_scores,
        _compute_mean_event_scores(
            filter_known_provinces(daily.rows.filter("has_humidity"), centroids), window
        ),
    )


def _compute_mean_event_scores(totals: DataFrame, window: DateWindow) -> DataFrame:
    scaler = EventScale(
        totals.agg(*alias_columns(merge_bounds_aggs())).first().asDict()
    )
    means = with_means(totals.filter(window.holds(col("obs_date"))))
    scored_df = scaler.apply(
        means.withColumnsRenamed(
            {"flood_rate": "is_flood", **dict(zip(MEAN_COLUMNS, METRICS))}
        )
    )
    mean_score = weighted_mean("event_risk_score", "sample_count").alias("risk_score")
    return (
        scored_df.filter("event_risk_score IS NOT NULL")
        .groupBy("province")
        .agg(mean_score)
    )


def _rank_and_join_scores(
    batch_scores: DataFrame, event_scores: DataFrame
) -> DataFrame:
    """Rank and combine both scores. Inputs hold only known provinces, so the lookup size bounds each partition."""

    def tag_scores(scores: DataFrame, definition: str) -> DataFrame:
        return scores.select(
            lit(definition).alias("definition"), "province", "risk_score"
        ).dropna()

    rank = row_number().over(
        Window.partitionBy("definition").orderBy(desc("risk_score"), "province")
    )
    ranked_df = (
        tag_scores(batch_scores, "batch")
        .union(tag_scores(event_scores, "event"))
        .withColumn("risk_rank", rank)
    )
    pivot_aggs = [
        F.max(when(col("definition") == definition, col(f"risk_{metric}"))).alias(
            f"{definition}_{metric}"
        )
        for metric in ("score", "rank")
        for definition in ("batch", "event")
    ]
    is_batch_high = is_high_risk("batch_score")
    is_event_high = is_high_risk("event_score")
    high_in = (
        when(is_batch_high & is_event_high, "both")
        .when(is_batch_high, "batch")
        .when(is_event_high, "events")
    )
    return (
        ranked_df.groupBy("province")
        .agg(*pivot_aggs)
        .withColumn("high_in", high_in.otherwise("neither"))
    )
