"""Test the detection of duplicate readings."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.quality import find_duplicate_readings
from spatewatch.operators.spreading import find_duplicate_candidates
from spatewatch.schemas import OBSERVATION_SCHEMA, READING_VALUE_COLUMNS
from tests.made_up import make_reading
from tests.support import collect_by_key, create_df, collect_rows

EARLY = datetime(2025, 10, 2)
LATE = datetime(2025, 10, 3)


def create_readings_with_levels(spark, row_count, level_expr):
    """Create readings from three sources whose values differ only in water level, a SQL expression over ``id``."""
    return spark.range(row_count).selectExpr(
        "id AS row_id",
        "TIMESTAMP_NTZ '2025-10-01' AS observed_at",
        "'Alder' AS province",
        f"double({level_expr}) AS water_level_m",
        *(
            f"1D AS {metric}"
            for metric in ("rainfall_mm", "temperature_c", "humidity_percent")
        ),
        "0 AS is_flood",
        "string(id % 3) AS source_path",
        "TIMESTAMP_NTZ '2025-10-02' AS received_at",
    )


def count_shuffled_rows(plan):
    """Return the number of rows written by all shuffles in an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_unique_readings_are_shuffled_once(spark):
    duplicates_df = find_duplicate_readings(
        create_readings_with_levels(spark, 10_000, "id % 9900")
    )
    assert sorted(row.first_row_id for row in duplicates_df.collect()) == list(
        range(100)
    )
    assert (
        10_000
        <= count_shuffled_rows(duplicates_df._jdf.queryExecution().executedPlan())
        <= 10_400
    )


def test_skewed_duplicates_are_counted_across_multiple_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings_df = create_readings_with_levels(
        spark, 100_000, "CASE WHEN id % 5 = 0 THEN 0 WHEN id < 3 THEN 1 ELSE id END"
    )
    candidates_df = find_duplicate_candidates(
        readings_df, READING_VALUE_COLUMNS, "row_id"
    )
    partition_sizes = [
        row["count"]
        for row in candidates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_002 and max(partition_sizes) < 4_000
    duplicate_groups = collect_by_key(
        find_duplicate_readings(readings_df), "first_row_id"
    )
    assert {
        key: (row["copies"], row["source_count"])
        for key, row in duplicate_groups.items()
    } == {0: (20_000, 3), 1: (2, 2)}


@pytest.mark.parametrize(
    ("level", "copies"),
    [("id % 50000", [2] * 50_000), ("if(id % 2 = 0, 0, id)", [50_000])],
)
def test_frequent_duplicates_are_grouped_without_extra_shuffle(
    spark, capsys, level, copies
):
    duplicates_df = find_duplicate_readings(
        create_readings_with_levels(spark, 100_000, level)
    )
    duplicates_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert [row.copies for row in duplicates_df.select("copies").collect()] == copies


@pytest.fixture
def repeats(spark):
    def collect_duplicate_groups(*rows):
        duplicate_groups = collect_rows(
            find_duplicate_readings(
                valid_readings(create_df(spark, rows, OBSERVATION_SCHEMA))
            ).drop("observed_at")
        )
        return sorted((tuple(row.values()) for row in duplicate_groups), key=str)

    return collect_duplicate_groups


def make_received_reading(row_id, source_path="a.csv", received_at=EARLY, **fields):
    return {
        **make_reading(**fields),
        "row_id": row_id,
        "source_path": source_path,
        "received_at": received_at,
    }


def test_nulls_signed_zeros_and_duplicate_ids_are_grouped_by_value(repeats):
    # The missing values and duplicate IDs are synthetic test data.
    negative_zero_row = make_received_reading(1, rainfall_mm="-0.0", temperature_c=None)
    positive_zero_row = make_received_reading(
        2, "b.csv", LATE, rainfall_mm="0", temperature_c="NA"
    )
    row_with_nulls = make_received_reading(None, None, None, province=None)
    assert repeats(
        negative_zero_row,
        negative_zero_row,
        positive_zero_row,
        row_with_nulls,
        row_with_nulls,
    ) == [
        (1, "Alder", 3, 2, EARLY, LATE),
        (None, "nan", 2, 0, None, None),
    ]


def test_hash_collisions_and_invalid_readings_are_not_duplicates(repeats):
    # Hashing skips nulls, so these two rows collide.
    colliding_rows = make_received_reading(
        1, temperature_c=None, humidity_percent=30
    ), make_received_reading(2, temperature_c=30, humidity_percent=None)
    assert (
        repeats(
            *colliding_rows,
            make_received_reading(3, date=None),
            make_received_reading(4, date=None),
        )
        == repeats()
        == []
    )
