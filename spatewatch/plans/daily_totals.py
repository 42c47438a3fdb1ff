"""An incrementally updated table of daily province totals that accepts late-arriving readings of any age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, trunc, when

from spatewatch.operators.totals import (
    TOTALS_SCHEMA,
    DailyTotals,
    merge_totals_aggs,
    with_means,
)
from spatewatch.schemas import MEAN_COLUMNS
from spatewatch.sinks.tables import VersionedTable

_KEY_SCHEMA = {"province": "string", "obs_date": "date", "month": "date"}
STORED_TOTALS_SCHEMA = {
    **_KEY_SCHEMA,
    **TOTALS_SCHEMA,
    "last_delivery": "string",
    "last_added": "bigint",
}


class DailyTotalsTable:
    """Daily totals partitioned by month, so a delivery rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, STORED_TOTALS_SCHEMA, by_date="month")

    def merge(self, readings_df: DataFrame, delivery_id: str) -> bool:
        """Upsert a delivery's readings into the totals, or return False if ``delivery_id`` was already merged.

        The ID is committed atomically with the totals, so retries are idempotent even after a crash.
        """
        if self.table.has_change(delivery_id):
            return False
        daily = DailyTotals.of_readings(readings_df)
        incoming_df = daily.rows.withColumns(
            {"month": trunc("obs_date", "month"), "added": col("sample_count")}
        )
        existing_df = self.table.read({day.replace(day=1) for day in daily.days})
        added_count = F.sum("added")
        merged_df = (
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*_KEY_SCHEMA)
            .agg(
                *merge_totals_aggs(),
                when(added_count > 0, delivery_id)
                .otherwise(F.max("last_delivery"))
                .alias("last_delivery"),
                coalesce(added_count, F.max("last_added")).alias("last_added"),
            )
        )
        self.table.replace_days(merged_df, (), change_id=delivery_id)
        return True

    def report(self, delivery_id: str) -> DataFrame:
        """Return all totals as means, with each row's merge action for ``delivery_id``, the most recent delivery."""
        added_count = when(
            col("last_delivery") == delivery_id, col("last_added")
        ).otherwise(0)
        action = (
            when(added_count == 0, "kept")
            .when(added_count == col("sample_count"), "inserted")
            .otherwise("updated")
        )
        return with_means(self.table.read()).select(
            "province",
            "obs_date",
            "sample_count",
            "flood_events",
            *MEAN_COLUMNS,
            added_count.alias("added_count"),
            action.alias("merge_action"),
        )
