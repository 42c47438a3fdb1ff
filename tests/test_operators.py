"""Test the operators that avoid data skew and all-pairs comparisons against brute-force implementations."""

import math
import random
from dataclasses import replace
from functools import cache

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from spatewatch.operators import joins
from spatewatch.operators.ranking import with_global_row_number
from spatewatch.operators.regions import find_connected_regions, find_nearby_pairs
from spatewatch.operators.run_requests import score_requests
from spatewatch.operators.spelling import fuzzy_match_names
from spatewatch.operators.spreading import (
    ROWS_PER_TASK_SETTING,
    deduplicate_skewed_rows,
)
from spatewatch.operators.timelines import with_preceding
from spatewatch.operators.totals import DailyTotals
from spatewatch.queries.inputs import Inputs
from spatewatch.queries.readings import unlocated_provinces
from spatewatch.sources.centroids import CENTROID_SCHEMA
from tests.made_up import CENTROIDS
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    create_df,
    collect_rows,
    run_reference_sql,
)


@cache
def edits(one, other):
    if not one or not other:
        return len(one) + len(other)
    return min(
        edits(one[1:], other) + 1,
        edits(one, other[1:]) + 1,
        edits(one[1:], other[1:]) + (one[0] != other[0]),
    )


def find_closest_match(name, known_names):
    distance, suggestion = min(
        (edits(name.lower(), candidate.lower()), candidate) for candidate in known_names
    )
    return (suggestion, distance) if distance <= 2 else (None, None)


def test_skewed_join_balances_partitions_and_keeps_all_matches(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(joins.BROADCAST_LIMIT_SETTING, "-1")
    configure(ROWS_PER_TASK_SETTING, "20")
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")

    def compute_two_rows_per_key(keys_df):
        return keys_df.selectExpr("key", "explode(array(key + 1, key + 2)) AS answer")

    joined_df = joins.compute_per_key_and_join(
        skewed_df, ["key"], compute_two_rows_per_key, "id"
    ).withColumn("task", spark_partition_id())
    actual = joined_df.toPandas()
    assert sorted(zip(actual.id, actual.answer - actual.key)) == [
        (row_id, offset) for row_id in range(3000) for offset in (1, 2)
    ]
    assert actual.task.value_counts().max() < len(actual) / 4


@pytest.mark.parametrize(("length", "is_broadcast"), [(1, True), (1000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, configure, capsys, length, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(joins.BROADCAST_LIMIT_SETTING, "5000")
    lookup_df = joins.materialize_and_broadcast_if_small(
        spark.range(100).withColumn("text", lit("x" * length))
    )
    spark.range(1000).join(lookup_df, "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_unseen_rows_compares_by_value(spark, configure, limit):
    def create_values_df(*values):
        return create_df(
            spark, [{"value": value} for value in values], {"value": "double"}
        )

    configure(joins.BROADCAST_LIMIT_SETTING, limit)
    unseen_df = joins.unseen_rows(
        create_values_df(1.0, 2.0, 2.0, -0.0, None),
        5,
        create_values_df(0.0, 1.0, 3.0, None),
    )
    assert collect_rows(unseen_df) == [{"value": 2.0}]


@pytest.mark.parametrize(("known_rows", "tasks"), [(0, 2), (2_400_000, 6)])
def test_unseen_rows_scales_partition_count_with_either_input(
    spark, configure, capsys, known_rows, tasks
):
    configure("spark.sql.shuffle.partitions", "1")
    unseen_df = joins.unseen_rows(
        spark.range(-500_000, 100_000), 600_000, spark.range(known_rows)
    )
    partition_sizes = [
        row["count"]
        for row in unseen_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (
        tasks,
        500_000 if known_rows else 600_000,
    )
    unseen_df.explain()
    assert "Aggregate" not in capsys.readouterr().out.split("Exchange", 1)[1]


def test_deduplicates_skewed_rows_and_keeps_unique_rows(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS value"
    )
    deduplicated_df = deduplicate_skewed_rows(skewed_df, 300_000)
    assert deduplicated_df.count() == deduplicated_df.distinct().count() == 100_002
    unseen_df = joins.unseen_rows(
        skewed_df, 300_000, spark.range(-1, 299_997).toDF("value")
    )
    assert set(collect_by_key(unseen_df, "value")) == {None, 299_997}


def test_unseen_rows_colocates_small_days_and_splits_skewed_timestamp(spark):
    day_expr = "date_add(DATE '2025-10-01', int(if(id % 2 = 0, 0, id % 60)))"
    skewed_df = spark.range(400_000).selectExpr(
        "id", f"CAST({day_expr} AS timestamp_ntz) AS time", f"{day_expr} AS day"
    )
    unseen_df = joins.unseen_rows(skewed_df, 400_000, skewed_df.limit(0))
    partition_day_counts = (
        unseen_df.groupBy(spark_partition_id().alias("task"), "day").count().toPandas()
    )
    partition_sizes = partition_day_counts.groupby("task")["count"].sum()
    assert (len(partition_sizes), partition_sizes.sum()) == (
        4,
        400_000,
    ) and partition_sizes.max() < 150_000
    assert len(partition_day_counts) < partition_day_counts.day.nunique() + len(
        partition_sizes
    )


def test_salting_large_daily_totals_preserves_run_scores(spark, odd_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_case_inputs = Inputs(spark, odd_dir)
    large_totals = replace(
        DailyTotals.of_readings(edge_case_inputs.readings),
        size=2 * joins.DEFAULT_BROADCAST_LIMIT,
    )
    scores_df = score_requests(
        edge_case_inputs.table("run_requests"), large_totals, edge_case_inputs.centroids
    )
    assert_tables_equal(
        scores_df.toArrow(), run_reference_sql("run_request_risk", odd_dir)
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_row_number(
        spark.range(1000).repartition(5), [desc("id")], "position"
    )
    assert collect_by_key(numbered_df, "id", "position") == {
        row_id: 1000 - row_id for row_id in range(1000)
    }


def test_preceding_row_is_found_across_partitions_but_not_across_keys(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    rows = []
    expected = {}
    last_by_key = {}
    for time in sorted(rng.sample(range(-2000, 2000), 600)):
        key = rng.choice("aaaabc")
        entry = {"time": time, "value": rng.choice((None, -time))}
        rows.append({"key": key, **entry})
        expected[time], last_by_key[key] = last_by_key.get(key), entry
    timeline_df = create_df(
        spark, rows, {"key": "string", "time": "int", "value": "int"}
    )
    assert (
        collect_by_key(
            with_preceding(timeline_df, ["key"], "time", "value"), "time", "preceding"
        )
        == expected
    )


def test_fuzzy_matching_agrees_with_brute_force(spark):
    rng = random.Random(2)

    def generate_names(count):
        return {
            "".join(rng.choices("abAé😀", k=rng.randint(1, 8))) for _ in range(count)
        }

    def create_provinces_df(names):
        return create_df(
            spark, [{"province": name} for name in names], {"province": "string"}
        )

    names = generate_names(400)
    known_names = generate_names(25)
    actual = collect_by_key(
        fuzzy_match_names(
            create_provinces_df(names), create_provinces_df(known_names), max_edits=2
        ),
        "province",
    )
    expected = {
        name: find_closest_match(name, known_names)
        for name in names
        if find_closest_match(name, known_names)[0]
    }
    assert {
        name: (row["suggestion"], row["edit_distance"]) for name, row in actual.items()
    } == expected


def test_unlocated_provinces_reports_unmatched_readings_and_suggestions(spark, odd_dir):
    expected = {
        name: (
            len(readings),
            readings.is_flood.sum(),
            min(readings.obs_date),
            max(readings.obs_date),
        )
        + ((None, None) if name in ("nan", "") else find_closest_match(name, CENTROIDS))
        for name, readings in run_reference_sql("valid_readings", odd_dir)
        .to_pandas()
        .groupby("province")
        if name not in CENTROIDS
    }
    actual = collect_by_key(unlocated_provinces(spark, odd_dir), "province")
    assert {name: tuple(row.values())[1:] for name, row in actual.items()} == expected


def test_nearby_pairs_match_brute_force_at_pole_and_antimeridian(spark):
    rng = random.Random(4)
    points = [(rng.uniform(-180, 180), rng.uniform(87, 90)) for _ in range(60)]
    points += [
        ((rng.uniform(177, 183) + 180) % 360 - 180, rng.uniform(-3, 3))
        for _ in range(60)
    ]

    def to_unit_vector(lon, lat):
        lon_rad = math.radians(lon)
        lat_rad = math.radians(lat)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    expected = {
        (str(left), str(right))
        for left in points
        for right in points
        if 2
        * 6371
        * math.asin(math.dist(to_unit_vector(*left), to_unit_vector(*right)) / 2)
        <= 150
    }
    centroids_df = create_df(
        spark,
        [dict(zip(CENTROID_SCHEMA, (str(point), *point))) for point in points],
        CENTROID_SCHEMA,
    )
    assert sorted(map(tuple, find_nearby_pairs(centroids_df, 150).collect())) == sorted(
        expected
    )


def test_connected_regions_span_chains_of_any_length(spark):
    chain = [f"p{number:02}" for number in random.Random(6).sample(range(14), 14)]
    regions_by_day = {1: [chain], 2: [chain[:5], chain[5:6], chain[6:]]}
    edges = [
        {"day": day, "province": name, "neighbour": neighbour}
        for day, regions in regions_by_day.items()
        for region in regions
        for index, name in enumerate(region)
        for neighbour in region[max(index - 1, 0) : index + 2]
    ]
    regions_df = find_connected_regions(
        create_df(
            spark, edges, {"day": "int", "province": "string", "neighbour": "string"}
        ),
        ["day"],
    )
    expected = [
        (day, name, min(region))
        for day, regions in regions_by_day.items()
        for region in regions
        for name in region
    ]
    assert sorted(map(tuple, regions_df.collect())) == sorted(expected)
