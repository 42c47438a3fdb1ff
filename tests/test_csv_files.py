"""Tests for CSV validation and ingestion. All files are synthetic, and many are intentionally malformed."""

import csv
import io
import random

import pytest

from spatewatch.plans.intake import ingest_csv_files, rejected_files_table
from spatewatch.queries.readings import csv_files_check, csv_files_ingest
from spatewatch.schemas import RAW_FIELDS
from spatewatch.sources import csv_files
from spatewatch.sources.csv_files import check_csv_files, split_csv_files_by_validity
from tests.made_up import (
    CSV_HEADER,
    SCHEMAS,
    CSV_RECORD,
    make_file_rows,
    generate_mutations,
    write_tables,
)
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    collect_rows,
    run_reference_sql,
    create_text_files_df,
)


def parse_csv_records(files_df, **size_options):
    return split_csv_files_by_validity(files_df, **size_options).records


def test_check_reports_status_missing_columns_and_record_count(spark):
    cases = {
        "": ("empty", None, None),
        "\ufeff\r\n\n": ("empty", None, None),
        CSV_HEADER: ("ok", [], 0),
        f"\ufeff\r\n{CSV_HEADER}\r\n\r\n{CSV_RECORD}": ("ok", [], 1),
        f'{CSV_HEADER},remark\n{CSV_RECORD},"two\nlines, ""quoted"""\nshort\n': (
            "ok",
            [],
            2,
        ),
        f"{CSV_HEADER}\n{CSV_RECORD},one too many\n": ("malformed", None, None),
        f'{CSV_HEADER}\n"never closed\n{CSV_RECORD}': ("malformed", None, None),
        f'{CSV_HEADER}\n"closed"early': ("malformed", None, None),
        f'{CSV_HEADER}\nopened"late"': ("malformed", None, None),
        CSV_HEADER.replace("province", " province").replace("date", "Date"): (
            "missing_columns",
            ["date", "province"],
            0,
        ),
    }
    results = collect_by_key(
        check_csv_files(
            create_text_files_df(spark, {content: content for content in cases})
        ),
        "path",
    )
    assert {path: tuple(row.values())[1:] for path, row in results.items()} == cases


def test_records_round_trip_with_any_column_order_quoting_and_line_ending(spark):
    rng, contents, expected = random.Random(3), {}, []
    for file_no in range(30):
        buffer = io.StringIO()
        fields = rng.sample([*RAW_FIELDS, "remark"], 8)
        quoting = rng.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL))
        line_ending = rng.choice(("\n", "\r\n"))
        writer = csv.DictWriter(
            buffer, fields, quoting=quoting, lineterminator=line_ending
        )
        writer.writeheader()
        for record_no in range(1, 21):
            values = {
                name: "".join(rng.choices('a1é ,"\\\n', k=rng.randrange(5)))
                for name in RAW_FIELDS
            }
            writer.writerow({**values, "remark": "one\r\ntwo"})
            expected.append(
                {"path": f"{file_no:02}.csv", "record_no": record_no, **values}
            )
        contents[f"{file_no:02}.csv"] = rng.choice(("", "\ufeff")) + buffer.getvalue()
    assert (
        collect_rows(
            parse_csv_records(create_text_files_df(spark, contents)).orderBy(
                "path", "record_no"
            )
        )
        == expected
    )


def test_first_duplicate_column_is_used_and_missing_fields_are_null(spark):
    files_df = create_text_files_df(
        spark, {"a.csv": f"province,{CSV_HEADER}\nBirch,2025-10-01,Alder,3"}
    )
    (record,) = collect_rows(parse_csv_records(files_df))
    assert (record["province"], record["rainfall_mm"], record["water_level_m"]) == (
        "Birch",
        "3",
        None,
    )


def test_boolean_strings_are_converted_only_when_file_has_no_other_flag_values(spark):
    def make_csv(*flags):
        return "\n".join([CSV_HEADER, *(CSV_RECORD[:-1] + flag for flag in flags)])

    files_df = create_text_files_df(
        spark,
        {"mixed": make_csv("True", "0"), "words": make_csv("True", "", '"False"')},
    )
    flags = [
        row["is_flood"]
        for row in collect_rows(
            parse_csv_records(files_df).orderBy("path", "record_no")
        )
    ]
    assert flags == ["True", "0", "1", None, "0"]


def test_slicing_large_file_preserves_records(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_SLICE", 10)
    lines = [CSV_RECORD.replace("Alder", f"P{record_no}") for record_no in range(1, 41)]
    files_df = create_text_files_df(
        spark, {"large.csv": "\n".join([CSV_HEADER, *lines]), "bare.csv": CSV_HEADER}
    )
    provinces = collect_by_key(
        parse_csv_records(files_df, large_file_bytes=10), "record_no", "province"
    )
    assert provinces == {record_no: f"P{record_no}" for record_no in range(1, 41)}


def test_long_fields_and_files_are_not_truncated(spark):
    remark = '"' + 'a ""b"",\n' * 100_000 + '"'
    content = "\n".join(
        [f"{CSV_HEADER},remark", f"{CSV_RECORD},{remark}", *[CSV_RECORD] * 50_000]
    )
    files_df = create_text_files_df(
        spark, {"whole": content, "broken at the very end": content + ',"'}
    )
    assert collect_by_key(check_csv_files(files_df), "path", "record_count") == {
        "whole": 50_001,
        "broken at the very end": None,
    }


def test_parsing_uses_single_scan_without_revalidation(spark, data_dir, capsys):
    parse_csv_records(spark.read.parquet(f"{data_dir}/csv_files.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "malformed" not in plan


def test_named_batch_ingestion_is_idempotent_and_reports_rejected_files(
    spark, tmp_path
):
    files_df = create_text_files_df(
        spark,
        {
            "inbox/good.csv": f"{CSV_HEADER}\njunk\n{CSV_RECORD}",
            "inbox/bad.csv": "date\n2025-10-01",
        },
    )
    for _ in range(2):
        table = ingest_csv_files(
            files_df, f"{tmp_path}/readings", f"{tmp_path}/refused", delivery="monday"
        )
    assert collect_by_key(table.read(), "record_no", "source_dataset") == {
        2: "good.csv"
    }
    rejected_df = rejected_files_table(spark, f"{tmp_path}/refused").read()
    assert collect_by_key(rejected_df, "path", "status") == {
        "inbox/bad.csv": "missing_columns"
    }


@pytest.mark.parametrize("query", [csv_files_check, csv_files_ingest])
def test_query_matches_reference_sql_on_fuzzed_files(spark, tmp_path, query):
    seeds = (
        f"{CSV_HEADER}\n{CSV_RECORD}\n\n{CSV_RECORD}\n{CSV_RECORD}\n",
        f'note,{CSV_HEADER}\r\n"a,""b""\r\nc",{CSV_RECORD}\r\n"",{CSV_RECORD}',
        f'{CSV_HEADER}\n{CSV_RECORD[:-1]}True\n{CSV_RECORD[:-1]}"False"\n2025-10-01,"Bir,ch"\n',
    )
    contents = {
        f"{file_no}.csv": text
        for file_no, text in enumerate(
            generate_mutations(seeds, '",\r\n 1', count=4000)
        )
    }
    tables = {**dict.fromkeys(SCHEMAS, ()), "csv_files": make_file_rows(contents)}
    assert_tables_equal(
        query(spark, write_tables(tmp_path, tables)).toArrow(),
        run_reference_sql(query.__name__, tmp_path),
    )
