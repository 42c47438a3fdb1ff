"""Test the field parsers. All input is synthetic, and most of it is deliberately malformed."""

import math
import re
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col

from spatewatch.functions import parsing
from tests.made_up import generate_mutations
from tests.support import collect_by_key


@pytest.fixture
def read(spark, tmp_path):
    """Evaluate a parser expression on strings read from Parquet, so the generated code runs as it does in a job."""

    def evaluate(expression, texts):
        pq.write_table(
            pa.table({"text": pa.array(set(texts), pa.string())}),
            tmp_path / "texts.parquet",
        )
        return collect_by_key(
            spark.read.parquet(str(tmp_path)).withColumn("value", expression),
            "text",
            "value",
        )

    return evaluate


def parse_number_reference(text):
    text = text.strip(parsing.WHITE_SPACE)
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def parse_timestamp_reference(text):
    pattern = (
        r"(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d))?(?:Z|[+-]\d\d:\d\d)?)?"
    )
    match = re.fullmatch(pattern, text.strip(parsing.WHITE_SPACE), re.ASCII)
    try:
        return (
            datetime(*map(int, match.groups("0")))
            if match and 1678 <= int(match[1]) <= 2261
            else None
        )
    except ValueError:
        return None


TIMESTAMP_MUTATIONS = list(
    generate_mutations(
        (
            *(
                "2025-10-01",
                "2025-10-31 23:59",
                "2025-10-15T08:30:15",
                "2025-10-15T08:30:15+07:00",
            ),
            *(
                "2261-12-31 23:59:59",
                "1678-01-01 00:00",
                "2025-1-1 1:1:1+7:00",
                "2025-10-1 1:1:01.25",
            ),
            *("20251-1-01 10:00", "2025-10-31      ", "2025-10-01 10:00Z  "),
        ),
        "0123569-:.+ TZ\t\x00\xa0\u3000",
    )
)


def test_parses_numbers(read):
    valid_cases = {
        "1.5": 1.5,
        " 1.5\u3000": 1.5,
        "+1.5": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "1.2e+01": 12.0,
        "1e-400": 0.0,
    }
    invalid_inputs = (
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1e400",
        "9" * 400,
        "12,5",
        "1_000",
        "1d",
        "2f",
        "0x10",
        "0x1p3",
        "๑๒",
        "1\0",
    )
    expected = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    assert read(parsing.number("text"), expected) == expected


def test_numbers_match_reference_parser(read):
    seeds = (
        "7",
        "12.5",
        "-0.25",
        "1.2e+01",
        "9e307",
        "0x1p3",
        "0X1.8P1",
        "3d",
        "Infinity",
    )
    expected = {
        text: parse_number_reference(text)
        for text in generate_mutations(seeds, "0189.+-eExXpdf:, \t\n\x01\x1f\xa0")
    }
    assert read(parsing.number("text"), expected) == expected


def test_parses_flags(read):
    expected = {
        "0": 0,
        "1": 1,
        "0.9": 0,
        "-3": 0,
        "7": 1,
        "3e10": 1,
        " 1": 1,
        "True": None,
        "inf": None,
        None: None,
    }
    assert read(parsing.parse_flag("text"), expected) == expected


def test_normalizes_province_names(read):
    missing = dict.fromkeys((None, *parsing.MISSING_TOKENS), "nan")
    unchanged = {
        name: name
        for name in (
            "Na",
            "Nan",
            "none",
            "Lower Tesk",
            "Alder\u200b",
            "\x1fAlder",
            "ลุ่มวาริกา",
            "~",
        )
    }
    stripped = {f"{space}Alder{space}": "Alder" for space in parsing.WHITE_SPACE}
    expected = {
        **missing,
        **unchanged,
        **stripped,
        "Alder\xa0": "Alder",
        "\u3000Alder": "Alder",
        " NA": "NA",
        " \t": "",
    }
    assert read(parsing.province_name("text"), expected) == expected


def test_local_timestamps_keep_wall_clock_time_in_any_time_zone(read, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    valid_cases = {
        "2025-10-01": datetime(2025, 10, 1),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        " 2025-10-01T23:59:58+07:00": datetime(2025, 10, 1, 23, 59, 58),
        "2025-10-01T05:06Z": datetime(2025, 10, 1, 5, 6),
    }
    invalid_inputs = (
        "2025-10",
        "2025-02-30",
        "2025-10-01 24:00",
        "2025-10-01Z",
        "1677-12-31",
        "2262-01-01",
        "epoch",
        None,
    )
    expected = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    assert read(parsing.local_time("text"), expected) == expected


def test_local_timestamps_match_reference_parser(read):
    expected = {text: parse_timestamp_reference(text) for text in TIMESTAMP_MUTATIONS}
    assert read(parsing.local_time("text"), expected) == expected


def test_date_prefilter_keeps_all_timestamps_in_range(read):
    start_date = date(2025, 10, 1)
    end_date = date(2025, 10, 31)
    passes_filter = read(
        parsing.may_be_in_date_range("text", start_date, end_date),
        [*TIMESTAMP_MUTATIONS, "2025-09-30 23:59", "2025-11-01"],
    )
    in_range = [
        text
        for text in TIMESTAMP_MUTATIONS
        if parse_timestamp_reference(text)
        and start_date <= parse_timestamp_reference(text).date() <= end_date
    ]
    assert len(in_range) > 1000
    assert all(passes_filter[text] for text in in_range)
    assert not passes_filter["2025-09-30 23:59"] and not passes_filter["2025-11-01"]


def test_instants_without_time_zone_default_to_utc(read, configure):
    configure("spark.sql.session.timeZone", "Asia/Bangkok")
    noon = datetime(2025, 10, 1, 12, tzinfo=UTC)
    expected = {
        **dict.fromkeys(
            (
                "2025-10-01T12:00:00",
                "2025-10-01T12:00:00Z",
                "2025-10-01T19:00:00+07:00",
            ),
            noon,
        ),
        "2025-10-01T12:00:00.000005": noon.replace(microsecond=5),
        **dict.fromkeys(
            (
                "2025-10-01",
                "2025-10-01 12:00:00",
                "2025-10-01T12:00:00.0000001",
                "2025-13-01T12:00:00",
            )
        ),
    }
    assert read(parsing.iso_instant(col("text")), expected) == expected


def test_splits_path_into_folder_and_file_name(read):
    path_parts = array(parsing.folder_name(col("text")), parsing.file_name(col("text")))
    expected = {
        "a/b c/d.csv": ["a/b c", "d.csv"],
        "d.csv": ["", "d.csv"],
        "/d.csv": ["", "d.csv"],
        "a/": ["a", ""],
    }
    assert read(path_parts, expected) == expected
