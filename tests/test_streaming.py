"""Streaming tests that simulate crash recovery by stopping jobs between input files and replaying the last batch."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from spatewatch.operators.joins import BROADCAST_LIMIT_SETTING, unseen_rows
from spatewatch.plans.intake import rejected_files_table
from spatewatch.schemas import OBSERVATION_SCHEMA
from spatewatch.sources.datasets import stream_text_files
from spatewatch.streaming import intake, monitoring
from spatewatch.streaming.runtime import StreamRun, replay_table, read_parquet_stream
from tests.made_up import (
    CSV_HEADER,
    NOON,
    CSV_RECORD,
    create_arrow_table,
    add_ingestion_metadata,
    make_reading,
    make_risk_row,
)
from tests.support import collect_by_key, observations, records, collect_rows


class StreamSourceFixture:
    """An input directory for synthetic observations and the checkpoint of the streaming job that reads it."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.checkpoint = folder / "checkpoint"
        self.delivered = 0
        self.inbox.mkdir()

    def deliver(self, *rows):
        pq.write_table(
            create_arrow_table(
                add_ingestion_metadata(rows, self.delivered), OBSERVATION_SCHEMA
            ),
            self.inbox / f"{self.delivered}.parquet",
        )
        self.delivered += len(rows)

    def stream(self):
        return read_parquet_stream(self.spark, str(self.inbox), OBSERVATION_SCHEMA)

    def catch_up(self, start_query):
        """Run the query, delete its last checkpoint commit, and restart it to replay that batch."""
        run_config = StreamRun(str(self.checkpoint))
        start_query(run_config).awaitTermination()
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()
        restarted_query = start_query(run_config)
        restarted_query.awaitTermination()
        assert restarted_query.recentProgress[0]["batchId"] == last_batch_id


@pytest.fixture
def feed(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return StreamSourceFixture(spark, tmp_path)


def test_routes_each_row_to_exactly_one_table(spark, tmp_path, feed):
    clean_table = intake.clean_readings_table(spark, f"{tmp_path}/clean")
    invalid_table = intake.invalid_rows_table(spark, f"{tmp_path}/invalid")
    for invalid_value in ("12,5", " NA"):
        feed.deliver(
            make_reading(),
            make_reading(rainfall_mm=invalid_value, remark="gauge\nunder water"),
        )
        feed.catch_up(
            lambda run_config: intake.split_valid_from_invalid(
                feed.stream(), clean_table, invalid_table, run_config
            )
        )
    assert collect_by_key(clean_table.read(), "row_id", "rainfall_mm") == {
        0: 10.0,
        2: 10.0,
    }
    assert collect_by_key(invalid_table.read(), "row_id", "rainfall_mm") == {
        1: "12,5",
        3: " NA",
    }
    assert set(collect_by_key(invalid_table.read(), "row_id", "remark").values()) == {
        "gauge\nunder water"
    }


def test_removes_duplicates_regardless_of_lateness_or_formatting(spark, tmp_path, feed):
    table = intake.get_deduplicated_readings_table(spark, f"{tmp_path}/table")
    first_batch = [make_reading(rainfall_mm="1.5", temperature_c=None)] * 2
    second_batch = [
        make_reading(rainfall_mm="1.50", temperature_c="NA", province=" Alder"),
        make_reading(date="1970-01-01"),
    ]
    for batch in (first_batch, second_batch):
        feed.deliver(*batch)
        feed.catch_up(
            lambda run_config: intake.deduplicate_readings(
                feed.stream(), table, run_config
            )
        )
    assert collect_by_key(table.read(), "obs_date", "rainfall_mm") == {
        date(2025, 10, 1): 1.5,
        date(1970, 1, 1): 10.0,
    }


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_each_batch_is_shuffled_and_sorted_once(
    spark, tmp_path, feed, configure, monkeypatch, capsys, limit
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    configure(BROADCAST_LIMIT_SETTING, limit)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    table = intake.get_deduplicated_readings_table(spark, f"{tmp_path}/table")
    for levels in (range(20), range(10, 30)):
        feed.deliver(*(make_reading(water_level_m=level) for level in levels))
        intake.deduplicate_readings(
            feed.stream(), table, StreamRun(str(feed.checkpoint))
        ).awaitTermination()
    assert [(plan.count("- Exchange "), plan.count("- Sort ")) for plan in plans] == [
        (1, 1),
        (1, 1),
    ]
    assert (table.read().count(), len(table.read().inputFiles())) == (30, 2)


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_deduplication_handles_nulls_signed_zero_and_batches_without_new_rows(
    spark, tmp_path, feed, configure, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    table = intake.get_deduplicated_readings_table(spark, f"{tmp_path}/table")
    # The nulls and the unparseable date are synthetic test data.
    null_fields = {"province": None, "temperature_c": None, "humidity_percent": None}
    negative_zero_row = make_reading(rainfall_mm="-0.0", **null_fields)
    zero_row = make_reading(rainfall_mm="0", **null_fields)
    for batch in (
        [make_reading(date="unknown")],
        [negative_zero_row, negative_zero_row],
        [zero_row],
    ):
        feed.deliver(*batch)
        intake.deduplicate_readings(
            feed.stream(), table, StreamRun(str(feed.checkpoint))
        ).awaitTermination()
    (row,) = collect_rows(table.read())
    assert (str(row["rainfall_mm"]), *(row[name] for name in null_fields)) == (
        "0.0",
        "nan",
        None,
        None,
    )


def test_small_split_size_for_stored_readings_is_scoped_to_the_stream(
    spark, tmp_path, feed, configure, monkeypatch
):
    config_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []

    def unseen_rows_spy(incoming_df, max_rows, existing_df):
        split_sizes.append(existing_df.sparkSession.conf.get(config_key))
        return unseen_rows(incoming_df, max_rows, existing_df)

    configure(config_key, "1g")
    monkeypatch.setattr(intake, "unseen_rows", unseen_rows_spy)
    table = intake.get_deduplicated_readings_table(spark, f"{tmp_path}/table")
    feed.deliver(make_reading())
    feed.catch_up(
        lambda run_config: intake.deduplicate_readings(feed.stream(), table, run_config)
    )
    assert (split_sizes, spark.conf.get(config_key), table.read().count()) == (
        [str(16 * 1024 * 1024)] * 2,
        "1g",
        1,
    )


def test_incoming_files_are_aggregated_or_rejected(spark, tmp_path, feed):
    totals_table = intake.get_file_totals_table(spark, f"{tmp_path}/totals")
    rejected_table = rejected_files_table(spark, f"{tmp_path}/refused")
    files_df = stream_text_files(spark, str(feed.inbox), "*.csv")
    for name in ("monday", "tuesday"):
        (feed.inbox / f"{name}.csv").write_text(
            f"{CSV_HEADER}\n{CSV_RECORD}\n{CSV_RECORD}\n"
        )
        (feed.inbox / f"{name} cut off.csv").write_text(
            f'{CSV_HEADER}\n{CSV_RECORD}\n"2025-'
        )
        feed.catch_up(
            lambda run_config: intake.aggregate_csv_files(
                files_df, totals_table, rejected_table, run_config
            )
        )
    (alder_totals,) = collect_rows(totals_table.read())
    assert (alder_totals["file_count"], alder_totals["sample_count"]) == (2, 4)
    assert (
        list(collect_by_key(rejected_table.read(), "path", "status").values())
        == ["malformed"] * 2
    )


def test_live_scores_track_latest_week_and_include_late_readings(
    spark, tmp_path, centroids, feed
):
    scores_table = monitoring.get_live_scores_table(spark, f"{tmp_path}/table")
    week_totals_table = monitoring.get_week_totals_table(spark, f"{tmp_path}/week")

    def ingest_and_get_sample_counts(*rows):
        feed.deliver(*rows)
        feed.catch_up(
            lambda run_config: monitoring.publish_live_scores(
                feed.stream(), centroids, week_totals_table, scores_table, run_config, 1
            )
        )
        return collect_by_key(scores_table.read(), "province", "sample_count")

    birch_reading = make_reading(province="Birch", date="2025-10-02")
    assert ingest_and_get_sample_counts(
        make_reading(date="2025-10-01"), birch_reading
    ) == {"Alder": 1, "Birch": 1}
    assert ingest_and_get_sample_counts(
        make_reading(province="Atlantis", date="2025-10-08"), birch_reading
    ) == {"Birch": 2}
    assert set(collect_by_key(week_totals_table.read(), "province")) == {
        "Birch",
        "Atlantis",
    }


def test_only_readings_more_than_two_days_late_are_counted_separately(
    spark, tmp_path, centroids, feed
):
    table = monitoring.get_hourly_totals_table(spark, f"{tmp_path}/table")
    deadline = datetime(2025, 10, 3, 8)
    on_time_reading = make_reading(rainfall_mm=20, received_at=deadline)
    late_reading = make_reading(
        rainfall_mm=99, is_flood=1, received_at=deadline + timedelta(microseconds=1)
    )
    for batch in (
        [make_reading(date="2025-10-01 08:59"), make_reading(province="Birch")],
        [on_time_reading, late_reading],
    ):
        feed.deliver(*batch)
        feed.catch_up(
            lambda run_config: monitoring.upsert_hourly_totals(
                feed.stream(), centroids, table, run_config
            )
        )
    hourly_totals = collect_by_key(
        table.read().select(*monitoring.HOURLY_TOTALS_SCHEMA), "province"
    )
    assert list(hourly_totals["Alder"].values()) == [
        "Alder",
        datetime(2025, 10, 1, 8),
        2,
        0,
        15.0,
        2.0,
        1,
    ]
    assert hourly_totals["Birch"]["sample_count"] == 1


def test_alerts_reuse_persisted_bounds_and_are_emitted_once(
    spark, tmp_path, centroids, feed
):
    start_date = date(2025, 10, 1)
    alerts_path = f"{tmp_path}/alerts"
    history = [make_reading(date="2025-09-30", water_level_m=level) for level in (0, 1)]

    def start_query(run_config):
        scale = monitoring.get_or_create_event_scale(
            observations(spark, history), centroids, start_date, f"{tmp_path}/bounds"
        )
        return monitoring.publish_alerts(
            feed.stream(), centroids, scale, start_date, alerts_path, run_config
        )

    for _ in range(2):
        feed.deliver(
            make_reading(water_level_m=2),
            make_reading(water_level_m=1),
            make_reading(date="2025-09-30", water_level_m=9),
        )
        feed.catch_up(start_query)
        history.append(make_reading(date="2025-09-30", water_level_m=100))
    assert collect_by_key(
        spark.read.parquet(alerts_path), "row_id", "event_risk_score"
    ) == {0: 0.84, 3: 0.84}


def test_scaling_bounds_are_stored_per_start_date(spark, tmp_path, centroids):
    history_df = observations(
        spark,
        [make_reading(date=f"2025-10-0{day}", water_level_m=day) for day in (1, 2)],
    )
    scales = [
        monitoring.get_or_create_event_scale(
            history_df, centroids, date(2025, 10, day), str(tmp_path)
        )
        for day in (2, 3, 2)
    ]
    assert [scale.bounds["water_level_m_max"] for scale in scales] == [1, 2, 1]


def test_late_reading_merges_two_episodes(spark, tmp_path, centroids, feed):
    table = monitoring.get_episodes_table(spark, f"{tmp_path}/table")

    def ingest_and_get_episode_sizes(*times):
        feed.deliver(
            *(make_reading(date=f"2025-10-01 {time}", is_flood=1) for time in times),
            make_reading(),
        )
        feed.catch_up(
            lambda run_config: monitoring.merge_flood_episodes(
                feed.stream(), centroids, table, run_config
            )
        )
        return [
            row["flood_readings"]
            for row in collect_rows(table.read().orderBy("started_at"))
        ]

    assert ingest_and_get_episode_sizes("01:00:00", "07:00:00", "13:00:01") == [2, 1]
    assert ingest_and_get_episode_sizes("10:00:00") == [4]
    assert ingest_and_get_episode_sizes("01:00:00", "02:00:00", "19:00:01") == [7]


def test_rewrites_only_month_partitions_with_changed_episodes(
    spark, tmp_path, centroids, feed
):
    table = monitoring.get_episodes_table(spark, f"{tmp_path}/table")

    def ingest_and_list_files(*timestamps):
        feed.deliver(
            *(make_reading(date=timestamp, is_flood=1) for timestamp in timestamps)
        )
        feed.catch_up(
            lambda run_config: monitoring.merge_flood_episodes(
                feed.stream(), centroids, table, run_config
            )
        )
        return set(table.read().inputFiles())

    unchanged_files = ingest_and_list_files(
        "2025-07-01", "2025-08-31 22:00", "2025-10-01"
    ) & ingest_and_list_files("2025-09-01 03:00")
    assert {path.split("/")[-2] for path in unchanged_files} == {
        "month=2025-07-01",
        "month=2025-10-01",
    }
    counts_by_month = collect_by_key(table.read(), "month", "flood_readings")
    assert {month.month: count for month, count in counts_by_month.items()} == {
        7: 1,
        9: 2,
        10: 1,
    }


def test_ingests_files_regardless_of_modification_time(feed):
    collected_rows = []
    run_config = StreamRun(str(feed.checkpoint))
    for modified_at in (NOON, NOON - timedelta(days=400)):
        feed.deliver(make_reading())
        os.utime(
            feed.inbox / f"{len(collected_rows)}.parquet",
            (modified_at.timestamp(), modified_at.timestamp()),
        )
        run_config.each_batch(
            feed.stream(), lambda batch_df, _: collected_rows.extend(batch_df.collect())
        ).awaitTermination()
    assert [row.row_id for row in collected_rows] == [0, 1]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_yields_every_row_once_across_batches(spark, feed, files):
    for _ in range(files):
        feed.deliver(*[make_reading()] * (120 // files))
    batches = []
    stream_df = replay_table(spark, str(feed.inbox), OBSERVATION_SCHEMA, batches=3)
    query = StreamRun(str(feed.checkpoint)).each_batch(
        stream_df, lambda batch_df, _: batches.append(batch_df.collect())
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert sorted(row.row_id for batch in batches for row in batch) == list(range(120))


def test_replay_preserves_partition_columns_and_includes_old_files(
    spark, tmp_path, feed
):
    source_paths = ["a.csv", "b.csv", "c.csv"]
    table_path = tmp_path / "table"
    observations(
        spark, [make_reading(source_path=name) for name in source_paths]
    ).write.parquet(str(table_path), None, "source_path")
    for years, file in enumerate(table_path.rglob("*.parquet"), 1):
        os.utime(file, (years * 3e7, years * 3e7))
    collected_rows = []
    stream_df = replay_table(spark, str(table_path), OBSERVATION_SCHEMA, batches=3)
    StreamRun(str(feed.checkpoint)).each_batch(
        stream_df, lambda batch_df, _: collected_rows.extend(batch_df.collect())
    ).awaitTermination()
    assert sorted(row.source_path for row in collected_rows) == source_paths
