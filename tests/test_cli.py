"""End-to-end CLI tests that check printed and written output for synthetic input files."""

import json
import os

import pytest

from spatewatch.cli import main
from spatewatch.cli.streams import STREAM_JOBS
from tests import made_up
from tests.made_up import CSV_HEADER

RUN_ARGS = (
    "--start 2025-10-01 --end 2025-10-02 --min-samples 2 --now 2025-10-03T06:00:00"
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``./`` to ``tmp_path`` and parses stdout as JSON."""
    lines = [
        f"2025-10-0{day} 0{hour}:00,{province},{level * 10},{level},{30 - hour},80,{int(level > 2)}"
        for province, level in (("Nan", 5), ("Bangkok", 1), ("Atlantis", 2))
        for day in (1, 2)
        for hour in (6, 7)
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/gauges.csv").write_text("\n".join([CSV_HEADER, *lines]))

    def run(command_line, exit_code=0):
        assert (
            main([arg.replace("./", f"{tmp_path}/") for arg in command_line.split()])
            == exit_code
        )
        return json.loads(capsys.readouterr().out or "null")

    return run


def read_json_rows(directory):
    return [
        json.loads(line)
        for part_file in directory.glob("part-*")
        for line in part_file.read_text().splitlines()
    ]


def test_province_page_reads_run_output_from_table_or_snapshot(command, tmp_path):
    (tmp_path / "settings").write_text("\n".join(RUN_ARGS.split()))
    summary = command(
        "run ./inbox/gauges.csv --output ./out --risk-table ./risk --strict @./settings"
    )
    assert (summary["dataset"], summary["records_used"], summary["rows_inserted"]) == (
        "gauges.csv",
        12,
        2,
    )
    for table, source in (("risk", "database"), ("lost", "geojson")):
        result = command(
            f"page ./lost.csv --risk-table ./{table} --snapshots ./out --output ./{source} {RUN_ARGS}"
        )
        assert (result["view"], result["risk_source"]) == ("provinces", source)
        ranks = {
            row["province"]: row["risk_rank"]
            for row in read_json_rows(tmp_path / source / "ranking")
        }
        assert ranks == {"Nan": 1, "Bangkok": 2}


def test_custom_date_and_flag_formats_produce_same_scores(spark, command, tmp_path):
    iso_csv = (tmp_path / "inbox/gauges.csv").read_text() + "\n"
    custom_csv = (
        iso_csv.replace("2025-10-", "2025/10/")
        .replace(",1\n", ",TRUE\n")
        .replace(",0\n", ",false\n")
    )
    (tmp_path / "DATA.CSV").write_text(custom_csv)
    (tmp_path / "spelling").write_text(
        "--date-format\nyyyy/MM/dd[ HH:mm]\n--flags-in-any-case"
    )
    command(f"run ./inbox --output ./out --risk-table ./iso {RUN_ARGS}")
    command(
        f"run ./DATA.CSV --output ./out --risk-table ./other {RUN_ARGS} @./spelling"
    )
    risk_dfs = (
        spark.read.parquet(f"{tmp_path}/{name}").drop("source_dataset", "batch")
        for name in ("iso", "other")
    )
    iso_rows, custom_rows = (sorted(df.collect()) for df in risk_dfs)
    assert len(iso_rows) == 2 and custom_rows == iso_rows


def test_page_reports_snapshot_path_and_recomputes_when_latest_is_empty(
    command, tmp_path
):
    snapshot_name = command(f"run ./inbox --output ./out {RUN_ARGS}")["snapshot_name"]
    snapshot_path = (tmp_path / "out" / snapshot_name).rename(
        tmp_path / "out/north.json"
    )
    os.utime(snapshot_path, (0, 0))
    page_command = f"page ./inbox --events ./none --snapshots ./out --snapshot-pattern *.json {RUN_ARGS}"
    result = command(f"{page_command} --output ./first")
    assert (result["risk_source"], result["snapshot_path"]) == (
        "geojson",
        f"file:{snapshot_path}",
    )
    (tmp_path / "out/newer.json").touch()
    result = command(f"{page_command} --output ./second")
    assert (result["risk_source"], result["snapshot_path"]) == ("csv", None)


@pytest.mark.parametrize("job", ["ingest", "stream inbox"])
def test_empty_file_is_reported_as_rejected(spark, command, tmp_path, job):
    (tmp_path / "inbox/NOTHING.CSV").touch()
    command(f"{job} ./inbox --output ./landed")
    (rejected,) = spark.read.parquet(f"{tmp_path}/landed/refused_files").collect()
    assert (rejected.path, rejected.status) == (
        f"file:{tmp_path}/inbox/NOTHING.CSV",
        "empty",
    )


@pytest.mark.parametrize("stored", ["", "--events ./stored"])
def test_event_page_writes_labels_and_map_points(command, tmp_path, stored):
    if stored:
        command("events ./inbox --output ./stored")
    result = command(
        f"page ./inbox --output ./page --day 2025-10-01 --hours 6 {stored}"
    )
    assert (result["view"], result["risk_source"]) == ("events", None)
    assert {row["label"] for row in read_json_rows(tmp_path / "page/top_labels")} == {
        "Nan (92.0%)",
        "Bangkok (5.0%)",
    }
    assert len(read_json_rows(tmp_path / "page/map_points")) == 2


def test_recover_compact_and_export_commands(spark, command, tmp_path):
    command(f"run ./inbox --output ./out --risk-table ./risk {RUN_ARGS}")
    assert (
        command(f"run ./inbox --output ./out {RUN_ARGS}.5")["db_status"] == "disabled"
    )
    assert command("recover ./out --risk-table ./risk") == {"rows_inserted": 2}
    compacted_path = command("compact --risk-table ./risk --output ./compact")[
        "risk_table"
    ]
    assert (
        command(
            f"page ./lost.csv --risk-table {compacted_path} --output ./page {RUN_ARGS}"
        )["risk_source"]
        == "database"
    )
    command("export --risk-table ./risk --output ./export")
    command("export --risk-table ./risk --output ./lines --lines")
    assert [feature["type"] for feature in read_json_rows(tmp_path / "lines")] == [
        "Feature"
    ] * 4
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("risk", "compact", "export")
    ] == [4, 2, 2]


def test_ingest_backfill_and_quarantine_commands(spark, command, tmp_path):
    command("ingest ./inbox --output ./landed")
    result = command("backfill ./landed/readings --output ./runs --min-samples 2")
    assert result == {"days_written": ["2025-10-01", "2025-10-02"]}
    command("quarantine ./inbox --output ./aside")
    assert {
        row.province for row in spark.read.parquet(f"{tmp_path}/aside").collect()
    } == {"Atlantis"}


def test_totals_merge_is_idempotent(command):
    assert [
        command("totals ./inbox --output ./totals")["merged"] for _ in range(2)
    ] == [True, False]


def test_trained_model_predicts_floods(spark, command, tmp_path):
    command("train ./inbox --model ./model")
    command("predict ./inbox --model ./model --output ./chances")
    predictions = spark.read.parquet(f"{tmp_path}/chances").collect()
    assert len(predictions) == 12 and all(
        (row.flood_probability > 0.5) == row.is_flood for row in predictions
    )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streaming_job_processes_available_data(command, tmp_path, configure, job):
    configure("spark.sql.shuffle.partitions", "2")
    flood_rows = made_up.add_ingestion_metadata(
        [made_up.make_reading(province="Nan", is_flood=1)]
    )
    tables = (
        {"risk_history": [made_up.make_risk_row()]}
        if job == "current"
        else {"observations": flood_rows}
    )
    (tmp_path / "feed").mkdir()
    made_up.write_tables(tmp_path / "feed", tables)
    command(
        f"stream {job} ./{'inbox' if job == 'inbox' else 'feed'} --output ./live --since 2025-10-01"
    )
    assert (tmp_path / "live/checkpoints" / job / "commits/0").exists()
    assert any((tmp_path / "live").rglob("*.parquet"))


def test_report_is_written_as_parquet(spark, command, tmp_path, odd_dir):
    command(f"report risk_history_audit {odd_dir} --output ./audit")
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 9


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("run ./lost.csv --output ./out", "There is no dataset"),
        (
            "run ./inbox --output ./out --start 2025-10-02 --end 2025-10-01",
            "after the end date",
        ),
        ("compact --output ./out", "needs --risk-table"),
    ],
)
def test_invalid_input_logs_error_and_exits_nonzero(command, caplog, line, message):
    command(line, exit_code=1)
    assert message in caplog.text
