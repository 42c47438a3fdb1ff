"""Tests for reading and cleaning datasets. All files are synthetic, and some are intentionally malformed."""

import csv
import gzip
import io
from datetime import date, datetime

import pytest

from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.windows import DateWindow
from spatewatch.schemas import MissingColumnsError
from spatewatch.sources import csv_datasets
from spatewatch.sources.centroids import read_centroids
from spatewatch.sources.csv_datasets import MalformedCsvError
from spatewatch.sources.datasets import ParseOptions, read_observations, read_text_files
from tests.made_up import CSV_HEADER, CSV_RECORD, generate_mutations, make_reading
from tests.support import collect_by_key, observations, collect_rows


def test_valid_reading_requires_date_rainfall_water_level_and_flood_flag(spark):
    fields = (
        "date",
        "rainfall_mm",
        "water_level_m",
        "is_flood",
        "province",
        "temperature_c",
        "humidity_percent",
    )
    df = observations(
        spark, [make_reading(**{field: "NA"}, source_path=field) for field in fields]
    )
    valid_rows = collect_by_key(valid_readings(df), "source_path")
    assert {field: row[field] for field, row in valid_rows.items()} == {
        "province": "nan",
        "temperature_c": None,
        "humidity_percent": None,
    }


def test_missing_columns_are_reported_in_sorted_order(spark):
    with pytest.raises(MissingColumnsError, match="date, is_flood, water_level_m"):
        valid_readings(
            observations(spark, [make_reading()]).drop(
                "water_level_m", "is_flood", "date"
            )
        )


def test_date_window_is_inclusive_and_cleaning_is_idempotent(spark):
    timestamps = (
        "2025-09-30 23:59:59",
        "2025-10-01",
        " 2025-10-02",
        "2025-10-03T23:59:59Z",
        "2025-10-04",
    )
    df = observations(spark, [make_reading(date=timestamp) for timestamp in timestamps])
    window = DateWindow(date(2025, 10, 1), date(2025, 10, 3))
    assert set(collect_by_key(valid_readings(df, window), "row_id")) == {1, 2, 3}
    assert set(
        collect_by_key(valid_readings(valid_readings(df), window), "row_id")
    ) == {1, 2, 3}


def test_csv_read_adds_ingestion_metadata(spark, tmp_path):
    path = tmp_path / "gauges [old].csv"
    path.write_text(
        f'\ufeffremark,{CSV_HEADER}\r\n"a, ""b""",{CSV_RECORD}\r\n,{CSV_RECORD}\r\n',
        encoding="utf-8",
    )
    second, first = collect_by_key(
        valid_readings(read_observations(spark, str(path))).orderBy("remark"), "row_id"
    ).values()
    assert (first["observed_at"], first["remark"], second["remark"]) == (
        datetime(2025, 10, 1, 8),
        'a, "b"',
        None,
    )
    assert "gauges" in first["source_path"] and first["received_at"]


def test_parquet_row_ids_are_stable_under_filtering(spark, tmp_path):
    source_df = observations(
        spark, [make_reading(rainfall_mm=rainfall) for rainfall in range(20)]
    )
    source_df.drop("row_id").write.parquet(f"{tmp_path}/rows")
    df = read_observations(spark, f"{tmp_path}/rows")
    rainfall_by_id = collect_by_key(df, "row_id", "rainfall_mm")
    assert len(rainfall_by_id) == 20
    assert (
        collect_by_key(df.filter("rainfall_mm > '5'"), "row_id", "rainfall_mm").items()
        < rainfall_by_id.items()
    )


def test_multiline_quoted_fields_are_detected(spark, tmp_path):
    remark = f"two\n{CSV_RECORD},and,more\nlines"
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f'remark,{CSV_HEADER}\n"{remark}",{CSV_RECORD}\n'.encode())
    )
    (row,) = collect_rows(read_observations(spark, str(tmp_path)))
    assert row["remark"] == remark


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        (f'{CSV_RECORD},"never closed', "never closed"),
        (f'{CSV_RECORD},"closed"early', "broken quoting"),
        (f'{CSV_RECORD},"open\n{CSV_RECORD},"and open again', "broken quoting"),
        ("2025-10-01,Nan,12,5,2.0,25,80,0,", "more than 8 fields"),
        (f'{CSV_RECORD},"two\nlines",more', "more than 8 fields"),
    ],
)
def test_malformed_record_raises_error_with_file_name(spark, tmp_path, line, fault):
    (tmp_path / "sound.csv").write_text(f"{CSV_HEADER},remark\n{CSV_RECORD},")
    (tmp_path / "the other.csv").write_text(
        "\n".join(
            [f"{CSV_HEADER},remark", *[CSV_RECORD] * 100, line, *[CSV_RECORD] * 100]
        )
    )
    with pytest.raises(MalformedCsvError, match=f"the other.csv has .*{fault}"):
        read_observations(spark, str(tmp_path)).select("date").count()


def test_parsing_matches_python_csv_reader_on_fuzzed_files(spark, tmp_path, configure):
    def parse_strict(text):
        try:
            parsed_rows = [
                row for row in csv.reader(io.StringIO(text), strict=True) if row
            ]
        except csv.Error:
            return None
        return (
            [(*row, "", "")[:3] for row in parsed_rows]
            if all(len(row) <= 3 for row in parsed_rows)
            else None
        )

    configure("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
    seeds = ('1,"a\nb,c,d,e\n""f""",2\n3,4" pipe,5\n', '"x\n","\ny",z\n,,\n"",6\n')
    expected, valid_dir = {}, tmp_path / "sound"
    valid_dir.mkdir()
    for file_no, body in enumerate(generate_mutations(seeds, '",\n7', count=400)):
        path = (
            tmp_path if parse_strict(body) is None else valid_dir
        ) / f"{file_no}.csv"
        path.write_text(f"a,b,c\n{body}")
        expected[f"file:{path}"] = parse_strict(body)
    errors_df = csv_datasets._find_first_parse_errors(
        csv_datasets._read_lines(spark, list(expected)), 3
    )
    assert {row.path for row in errors_df.collect()} == {
        path for path, rows in expected.items() if rows is None
    }
    actual = (
        read_observations(spark, str(valid_dir), ids=False)
        .select("source_path", "a", "b", "c")
        .fillna("")
        .collect()
    )
    assert sorted(actual) == sorted(
        (path, *row) for path, rows in expected.items() for row in rows or ()
    )


def test_parse_errors_are_independent_of_split_boundaries(spark, tmp_path, configure):
    seeds = (
        '1,"a\nb,c,d,e\n""f""",2\n3,4" pipe,5\n',
        '"x\n","\ny","\n""\n",z\n"",6\n',
        '"\n"\n"\n","\n"\n"\n",,\n',
    )
    for file_no, body in enumerate(generate_mutations(seeds, '",\n7', count=150)):
        (tmp_path / f"{file_no}.csv").write_text(f"a,b,c\n{body}")
    configure("spark.sql.files.maxPartitionNum", "8")
    results = []
    for split_size in ("128m", "9", "3"):
        configure("spark.sql.files.maxPartitionBytes", split_size)
        results.append(
            sorted(
                csv_datasets._find_first_parse_errors(
                    csv_datasets._read_lines(spark, [str(tmp_path)]), 3
                ).collect()
            )
        )
    assert (
        results[0] == results[1] == results[2]
        and len({row.fault for row in results[0]}) == 3
    )


def test_quote_validation_does_not_shuffle_whole_file_to_one_task(
    spark, tmp_path, configure
):
    def iter_file_shuffle_counts(node):
        if (
            node.nodeName() == "Exchange"
            and node.outputPartitioning().expressions().size() == 1
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_file_shuffle_counts(node.children().apply(index))

    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.files.maxPartitionBytes", "10k")
    (tmp_path / "a.csv").write_text('"1","two\nlines","3"\n' * 5000)
    errors_df = csv_datasets._find_first_parse_errors(
        csv_datasets._read_lines(spark, [f"{tmp_path}/a.csv"]), 3
    )
    assert errors_df.collect() == []
    assert (
        max(iter_file_shuffle_counts(errors_df._jdf.queryExecution().executedPlan()))
        == 10
    )


def test_file_stays_splittable_despite_literal_quotes_and_other_multiline_files(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "20k")
    (tmp_path / "pipes.csv").write_text(
        "\n".join([f"{CSV_HEADER},remark", *[f'{CSV_RECORD},5" pipe'] * 2001])
    )
    (tmp_path / "wrapped.csv").write_text(
        f'{CSV_HEADER},remark\n{CSV_RECORD},"two\nlines"'
    )
    rows = (
        read_observations(spark, str(tmp_path), ids=False)
        .selectExpr("remark", "spark_partition_id()")
        .collect()
    )
    partition_ids = [
        partition_id for remark, partition_id in rows if remark == '5" pipe'
    ]
    assert (len(rows), len(partition_ids)) == (2002, 2001) and len(
        set(partition_ids)
    ) > 4


def test_reads_csv_files_recursively_and_logs_skipped_files(spark, tmp_path, caplog):
    included = ["C.CSV", "_d.csv", "a+b c.csv", "north/b.csv"]
    skipped = ["notes.txt", ".draft.csv", "_temporary/e.csv"]
    for name in (*included, *skipped):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{CSV_HEADER}\n{CSV_RECORD}\n")
    rows_by_path = collect_by_key(
        read_observations(spark, str(tmp_path)), "source_path"
    )
    assert sorted(rows_by_path) == [f"file:{tmp_path}/{name}" for name in included]
    assert all(name in caplog.text for name in skipped)


def test_csv_row_ids_are_independent_of_split_size_and_directory(
    spark, tmp_path, configure
):
    lines = [
        CSV_HEADER,
        *(CSV_RECORD.replace("10.0", str(index % 700)) for index in range(1000)),
        *[CSV_RECORD] * 25_000,
    ]
    results = []
    for split_size in ("128m", "100k"):
        configure("spark.sql.files.maxPartitionBytes", split_size)
        (tmp_path / split_size).mkdir()
        (tmp_path / split_size / "a.csv").write_text("\n".join(lines))
        results.append(
            collect_by_key(
                read_observations(spark, f"{tmp_path}/{split_size}/a.csv"),
                "row_id",
                "rainfall_mm",
            )
        )
    assert results[0] == results[1] and len(results[0]) == 26_000


def test_custom_date_formats_parse_independently_of_session_time_zone(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    cases = {
        "2025/10/31": datetime(2025, 10, 31),
        " 3/9/2025 2:30": datetime(2025, 3, 9, 2, 30),
        "2025-10-31 06:00:01.25": datetime(2025, 10, 31, 6, 0, 1),
        "2025-10-31T07:00": datetime(2025, 10, 31, 7),
    }
    lines = [f"{text},Alder,1,1,1,1,0" for text in (*cases, "2025/02/30")]
    (tmp_path / "readings.txt").write_text("\n".join([CSV_HEADER, *lines]))
    parse_options = ParseOptions(
        ["yyyy/MM/dd", "M/d/yyyy[ H:mm]", "yyyy-MM-dd HH:mm:ss.SSSSSS"]
    )
    readings_df = valid_readings(
        read_observations(spark, f"{tmp_path}/readings.txt", parse_options)
    )
    assert set(collect_by_key(readings_df, "observed_at")) == set(cases.values())


@pytest.mark.parametrize(
    ("flags", "expected"), [(("True", "False", ""), [1, 0]), (("True", "0"), [0])]
)
def test_boolean_strings_are_converted_only_when_dataset_has_no_other_flag_values(
    spark, tmp_path, flags, expected
):
    (tmp_path / "a.csv").write_text(
        "\n".join([CSV_HEADER, *(CSV_RECORD[:-1] + flag for flag in flags)])
    )
    assert [
        row["is_flood"]
        for row in collect_rows(valid_readings(read_observations(spark, str(tmp_path))))
    ] == expected


def test_small_csv_file_preserves_record_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [f"remark,{CSV_HEADER}", *(f"{index},{CSV_RECORD}" for index in range(50))]
        )
    )
    assert [
        int(row["remark"])
        for row in collect_rows(read_observations(spark, str(tmp_path)))
    ] == list(range(50))


def test_mismatched_headers_raise_instead_of_reading_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n{CSV_RECORD}\n")
    swapped_header = CSV_HEADER.replace(
        "rainfall_mm,water_level_m", "water_level_m,rainfall_mm"
    )
    (tmp_path / "b.csv").write_text(f"{swapped_header}\n{CSV_RECORD}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        valid_readings(read_observations(spark, str(tmp_path))).collect()


def test_missing_dataset_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_observations(spark, f"{tmp_path}/nothing.csv")


def test_read_text_files_recurses_and_replaces_invalid_utf8(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "a.csv").write_bytes(b"caf\xe9")
    (tmp_path / "notes.txt").write_text("other")
    assert [
        row["content"]
        for row in collect_rows(read_text_files(spark, str(tmp_path), "*.csv"))
    ] == ["caf\ufffd"]


def test_read_text_files_includes_empty_and_underscore_prefixed_files(spark, tmp_path):
    contents = {
        "a+b.csv": "plain",
        "empty.csv": "",
        "_under.csv": "score",
        "_both.csv": "",
    }
    for name, content in {**contents, ".hidden.csv": "dot", "other.txt": ""}.items():
        (tmp_path / name).write_text(content)
    (tmp_path / "folder.csv").mkdir()
    actual = collect_by_key(
        read_text_files(spark, str(tmp_path), "*.csv"), "path", "content"
    )
    assert actual == {
        f"file:{tmp_path}/{name}": content for name, content in contents.items()
    }


def test_path_filter_opens_only_matching_text_file(spark, tmp_path):
    for name in ("wanted one", "other"):
        (tmp_path / f"{name}.csv").write_text(name)
    files_df = read_text_files(spark, str(tmp_path), "*.csv")
    (tmp_path / "other.csv").unlink()
    (row,) = files_df.filter(
        files_df.path == f"file:{tmp_path}/wanted one.csv"
    ).collect()
    assert row.content == "wanted one"


def test_read_centroids_uses_file_or_built_in_defaults(spark, tmp_path):
    (tmp_path / "points.csv").write_text("lat,province,lon\n14.5,Birch,100.5\n")
    assert collect_rows(read_centroids(spark, str(tmp_path))) == [
        {"province": "Birch", "lon": 100.5, "lat": 14.5}
    ]
    built_in = collect_by_key(read_centroids(spark), "province", "lat")
    assert (len(built_in), built_in["Nan"]) == (15, 18.7756)
