import json
import uuid
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from spatewatch.filesystem import FileSystem
from spatewatch.operators.cleaning import valid_readings
from spatewatch.plans.daily_totals import DailyTotalsTable
from spatewatch.schemas import READING_SCHEMA
from spatewatch.sinks.hourly_table import HourlyTable, materialize_with_hour_stats
from spatewatch.sinks.tables import AppendTable, VersionedTable
from tests.made_up import make_reading
from tests.support import collect_by_key, create_df, observations

SCHEMA = {"name": "string", "day": "date", "value": "int"}
MONDAY = date(2025, 10, 6)
TUESDAY = date(2025, 10, 7)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark, [dict(zip(SCHEMA, row)) for row in values], SCHEMA
    )


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last partition fails, simulating a partial write."""
    value_expr = when(col("id") < 7, col("id")).otherwise(
        raise_error("lost on the way")
    )
    return spark.range(8, numPartitions=8).withColumns(
        {"name": lit("z"), "day": lit(MONDAY), "value": value_expr}
    )


def read_values_by_name(table, days=None):
    return collect_by_key(table.read(days), "name", "value")


@pytest.mark.parametrize("kind", [AppendTable, VersionedTable])
def test_missing_table_reads_as_empty_with_schema(spark, tmp_path, kind):
    empty_df = kind(spark, f"{tmp_path}/absent", SCHEMA, by_date="day").read()
    assert (dict(empty_df.dtypes), empty_df.count()) == (SCHEMA, 0)


def test_append_is_atomic_and_idempotent(spark, tmp_path, rows, failing_rows):
    table = AppendTable(spark, f"{tmp_path}/a [b]", SCHEMA)
    table.append(rows(("a", MONDAY, 1)))
    with pytest.raises(Exception, match="lost on the way"):
        table.append(failing_rows, "second")
    assert read_values_by_name(table) == {"a": 1}
    for value in (2, 3):
        table.append(rows(("b", TUESDAY, value)), "second")
    assert read_values_by_name(table) == {"a": 1, "b": 2}


def test_append_rejects_directory_of_plain_parquet_files(spark, tmp_path, rows):
    rows(("a", MONDAY, 1)).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(ValueError, match="loose Parquet files"):
        AppendTable(spark, f"{tmp_path}/plain", SCHEMA).append(rows(("b", MONDAY, 2)))


def test_appended_partitions_are_readable_by_date_and_as_plain_parquet(
    spark, tmp_path, rows
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, by_date="day")
    table.append(rows(("a", MONDAY, 1), ("b", TUESDAY, 2)))
    table.append(rows(("c", TUESDAY, 3)))
    assert read_values_by_name(table, [TUESDAY, date.min]) == {"b": 2, "c": 3}
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_replace_is_atomic_and_preserves_reader_snapshots(
    spark, tmp_path, rows, failing_rows
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", MONDAY, 1)))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="lost on the way"):
        table.replace(failing_rows, "second")
    assert (read_values_by_name(table), table.has_change("second")) == ({"a": 1}, False)
    table.replace(rows(("b", MONDAY, 2)), "second")
    assert (read_values_by_name(table), table.has_change("second")) == ({"b": 2}, True)
    assert collect_by_key(snapshot_df, "name", "value") == {"a": 1}


def test_versions_are_ordered_numerically(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, by_date="day")
    for value in range(1, 12):
        table.replace(rows(("a", MONDAY, value)))
    assert read_values_by_name(table) == {"a": 11}


def test_date_partitions_are_replaced_upserted_and_cleared_independently(
    spark, tmp_path, rows
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, by_date="day")
    table.replace(rows(("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", TUESDAY, 3)))
    monday_files = table.read([MONDAY]).inputFiles()
    table.upsert(rows(("b", TUESDAY, 4), ("d", TUESDAY, 5)), ["name"])
    assert read_values_by_name(table) == {"a": 1, "b": 4, "c": 3, "d": 5}
    assert table.read([MONDAY]).inputFiles() == monday_files
    table.replace_days(rows(), [TUESDAY])
    assert (read_values_by_name(table), table.days()) == ({"a": 1}, {MONDAY, TUESDAY})
    table.replace(rows(("e", TUESDAY, 6)))
    assert read_values_by_name(table) == {"e": 6}


@pytest.mark.parametrize(
    ("by_date", "expected"), [(None, "version=1"), ("day", f"version=1/day={TUESDAY}")]
)
def test_only_directories_without_current_rows_are_superseded(
    spark, tmp_path, rows, by_date, expected
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, by_date)
    table.replace(rows(("a", MONDAY, 1), ("b", TUESDAY, 2)))
    table.upsert(rows(("b", TUESDAY, 3)), ["name"])
    assert table.superseded() == [f"file:{tmp_path}/{expected}"]


@pytest.mark.parametrize("kind", [AppendTable, VersionedTable])
def test_filesystem_calls_per_commit_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, kind
):
    table = kind(spark, str(tmp_path), SCHEMA, by_date="day")
    call_counts = Counter()

    def stage_without_spark(_):
        (partition_dir := tmp_path / f"_pending-{uuid.uuid4().hex}/day={MONDAY}").mkdir(
            parents=True
        )
        return str(partition_dir.parent)

    def make_spy(method_name, method):
        def count_and_call(fs, path, *args, **kwargs):
            call_counts[
                (
                    "listing of the table"
                    if (method_name, path) == ("find", table.path)
                    else method_name
                )
            ] += 1
            return method(fs, path, *args, **kwargs)

        return count_and_call

    def commit_and_count_calls(commit_id):
        call_counts.clear()
        if kind is AppendTable:
            table.append(None, str(commit_id))
        elif not table.has_change(str(commit_id)):
            table.replace_days(None, table.days(), str(commit_id))
        return dict(call_counts)

    monkeypatch.setattr(table, "stage", stage_without_spark)
    for method_name in ("exists", "find", "make_folder", "read", "write", "rename"):
        monkeypatch.setattr(
            FileSystem,
            method_name,
            make_spy(method_name, getattr(FileSystem, method_name)),
        )
    baseline_counts = list(map(commit_and_count_calls, range(11)))[-1]
    for commit_id in range(12, 2000):
        (
            commit_dir := tmp_path
            / f"{'batch' if kind is AppendTable else 'version'}={commit_id}"
        ).mkdir()
        (commit_dir / "_manifest.json").write_text(
            json.dumps({"version": commit_id, "days": {str(MONDAY): 11}})
        )
    commit_and_count_calls(2000)
    assert (
        commit_and_count_calls(2001) == baseline_counts
        and "listing of the table" not in baseline_counts
    )
    assert "rename" not in commit_and_count_calls(7)


@pytest.mark.parametrize("lost", ["pointer's update", "pointer", "manifests"])
def test_resolves_latest_version_with_stale_or_missing_pointer(
    spark, tmp_path, rows, lost
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, by_date="day")
    table.replace(rows(("a", MONDAY, 1), ("b", TUESDAY, 2)), "first")
    table.upsert(rows(("b", TUESDAY, 3)), ["name"])
    for file in [
        *tmp_path.glob("*_newest*"),
        *(tmp_path.glob("*/*_manifest*") if lost == "manifests" else ()),
    ]:
        file.unlink()
    if lost == "pointer's update":
        (tmp_path / "_newest").write_text("1")
    table.upsert(rows(("c", MONDAY, 4)), ["name"])
    assert (read_values_by_name(table), table.has_change("first")) == (
        {"a": 1, "b": 3, "c": 4},
        True,
    )


def test_read_hours_prunes_files_and_pushes_down_time_filter(spark, tmp_path, capsys):
    def create_readings_df(*timestamps):
        return valid_readings(
            observations(
                spark, [make_reading(date=timestamp) for timestamp in timestamps]
            )
        ).select(*READING_SCHEMA)

    table = HourlyTable(spark, str(tmp_path), READING_SCHEMA)
    table.append(
        create_readings_df(
            "2025-10-01 06:59:59",
            "2025-10-01 07:00",
            "2025-10-01 08:00",
            "1969-12-31 23:30",
        )
    )
    table.append(create_readings_df("2025-10-01 09:00", "2025-10-02 07:00"))
    _, late_hours, _ = materialize_with_hour_stats(
        create_readings_df("2025-10-01 07:45", "1969-12-31 23:00", "2025-12-24")
    )
    with pytest.raises(Exception, match="never committed"):
        table.append(
            create_readings_df("2025-10-01 07:10").withColumn(
                "province", raise_error("never committed")
            ),
            hours=late_hours,
        )
    result_df = table.read_hours(late_hours)
    result_df.explain("formatted")
    assert "LessThan(observed_at,2025-10-01T08:00)" in capsys.readouterr().out
    assert sorted(str(row.observed_at) for row in result_df.collect()) == [
        "1969-12-31 23:30:00",
        "2025-10-01 07:00:00",
    ]
    assert len(result_df.inputFiles()) == 2


def test_read_hours_includes_readings_written_without_hour_index(spark, tmp_path):
    readings_df, hours, _ = materialize_with_hour_stats(
        valid_readings(observations(spark, [make_reading()]))
    )
    AppendTable(spark, str(tmp_path), READING_SCHEMA, by_date="obs_date").append(
        readings_df
    )
    assert (
        HourlyTable(spark, str(tmp_path), READING_SCHEMA).read_hours(hours).count() == 1
    )


def test_daily_totals_merge_late_batch_idempotently(spark, tmp_path):
    def create_batch_df(*readings):
        return valid_readings(observations(spark, readings))

    totals_table = DailyTotalsTable(spark, str(tmp_path))
    totals_table.merge(
        create_batch_df(
            make_reading(temperature_c=None),
            make_reading(),
            make_reading(province="Birch", date="2025-09-01"),
        ),
        "one",
    )
    late_df = create_batch_df(
        make_reading(temperature_c=29), make_reading(province="Cedar")
    )
    assert [totals_table.merge(late_df, "two") for _ in range(2)] == [True, False]
    report = collect_by_key(totals_table.report("two"), "province")
    merge_actions = {province: row["merge_action"] for province, row in report.items()}
    assert merge_actions == {"Alder": "updated", "Birch": "kept", "Cedar": "inserted"}
    assert (report["Alder"]["sample_count"], report["Alder"]["temperature_c_mean"]) == (
        3,
        27.0,
    )
