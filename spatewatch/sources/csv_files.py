"""Parse incoming CSV files, each with its own header, and accept or reject each file as a whole.

Spark's CSV reader applies one header to all files and silently repairs invalid quoting, so these
files are parsed with regexes instead. The format is RFC 4180 with LF or CRLF line endings; a
leading byte order mark and empty lines are ignored. All quantifiers are possessive, which keeps
matching linear and non-recursive regardless of file or field length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    format_string,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spatewatch.functions.parsing import normalize_boolean_text
from spatewatch.operators.columns import alias_columns, with_columns_once
from spatewatch.operators.joins import broadcast_if_small
from spatewatch.operators.spreading import repartition_if_small
from spatewatch.schemas import RAW_FIELDS
from spatewatch.workspace import materialize_with_metrics

FILE_REPORT_SCHEMA = {
    "path": "string",
    "status": "string",
    "missing_columns": "array<string>",
    "record_count": "bigint",
}

# Files above this size are split into slices of this many records and rebalanced across tasks.
LARGE_FILE_BYTES = 4 * 1024 * 1024
RECORDS_PER_SLICE = 10_000

_BYTES_PER_KEY = 48

# A quoted field with inner quotes doubled, or one with no quotes, commas or line endings. A lone CR is literal.
_FIELD_REGEX = r'(?>"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'

# Matches up to the next unquoted line ending. Never matches an empty line or the byte order mark.
_RECORD_REGEX = r'(?!\A\ufeff)(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'

# These two patterns match whole files.
_EMPTY_FILE_REGEX = r"\A\ufeff?+(?:\r?\n)*+\z"
_WELL_FORMED_FILE_REGEX_TEMPLATE = (
    rf"\A\ufeff?+(?:{_FIELD_REGEX}(?:,{_FIELD_REGEX}){{0,%s}}+(?:\r?\n|\z))*+\z"
)


def check_csv_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``: empty, malformed, missing_columns or ok.

    Malformed means invalid quoting or a record with more fields than the header.
    """
    return _build_file_reports(files_df).select(*FILE_REPORT_SCHEMA)


@dataclass(frozen=True)
class CsvValidationResult:
    """Reports for rejected files (``refused``) and the parsed ``records`` of accepted files.

    Each record has a ``path``, a ``record_no`` and the required fields as strings. Missing trailing
    fields are null. If all flags in a file are True or False, they are normalized to 1 and 0.
    """

    refused: DataFrame
    records: DataFrame


def split_csv_files_by_validity(
    files_df: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> CsvValidationResult:
    """Eagerly validate each file once. Only the reports are materialized; records are read lazily."""
    is_rejected = col("status") != "ok"
    rejected_or_large_df = _build_file_reports(files_df, count_if=is_rejected).filter(
        is_rejected | (col("bytes") > large_file_bytes)
    )
    reports_df, metrics = materialize_with_metrics(
        rejected_or_large_df,
        refused=F.count_if(is_rejected),
        large=F.count_if(~is_rejected),
    )
    rejected_df = reports_df.filter(is_rejected)
    rejected_keys_df = broadcast_if_small(
        rejected_df.select("fingerprint"), _BYTES_PER_KEY * metrics["refused"]
    )

    def extract_accepted_bodies(df: DataFrame) -> DataFrame:
        return _extract_file_bodies(
            df.withColumn("fingerprint", _fingerprint()).join(
                rejected_keys_df, "fingerprint", "left_anti"
            )
        )

    is_large = octet_length("content") > large_file_bytes
    bodies_df = extract_accepted_bodies(
        repartition_if_small(files_df).filter(~is_large)
    ).withColumn("first_no", lit(1))
    if metrics["large"]:
        bodies_df = bodies_df.unionByName(
            extract_accepted_bodies(files_df.filter(is_large))
            .withColumn(
                "first_no",
                explode(sequence(lit(1), size("records") + 1, lit(RECORDS_PER_SLICE))),
            )
            .withColumn(
                "records", F.slice("records", col("first_no"), RECORDS_PER_SLICE)
            )
            .hint("rebalance")
        )
    return CsvValidationResult(
        rejected_df.select(*FILE_REPORT_SCHEMA), _parse_records(bodies_df)
    )


def _build_file_reports(
    files_df: DataFrame, count_if: Column | bool = True
) -> DataFrame:
    is_readable = col("status").isin("ok", "missing_columns")
    return _with_validation_status(repartition_if_small(files_df)).select(
        "path",
        "status",
        when(is_readable, _missing_columns()).alias("missing_columns"),
        when(is_readable & count_if, size(_split_records()) - 1)
        .cast("bigint")
        .alias("record_count"),
        octet_length("content").alias("bytes"),
        _fingerprint().alias("fingerprint"),
    )


def _fingerprint() -> Column:
    """Build a join key that distinguishes files even when paths are null or duplicated."""
    return struct(xxhash64("path"), xxhash64("content"))


def _parse_records(bodies_df: DataFrame) -> DataFrame:
    records_df = bodies_df.select(
        "path",
        "positions",
        "has_word_flags",
        "first_no",
        posexplode("records").alias("offset", "record"),
    )
    values = {
        name: _get_field(col("fields"), col(f"positions.{name}")) for name in RAW_FIELDS
    }
    flag = values["is_flood"]
    values["is_flood"] = when(
        col("has_word_flags"), normalize_boolean_text(flag)
    ).otherwise(flag)
    return with_columns_once(
        records_df, {"fields": _split_fields(col("record"))}
    ).select(
        "path",
        (col("first_no") + col("offset")).cast("bigint").alias("record_no"),
        *alias_columns(values),
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    header = transform(
        _split_fields(regexp_extract("content", _RECORD_REGEX, 0)), _unquote
    )
    return files_df.select("path", "content", header.alias("header"))


def _with_validation_status(files_df: DataFrame) -> DataFrame:
    content = col("content")
    is_well_formed = regexp_like(
        content, format_string(_WELL_FORMED_FILE_REGEX_TEMPLATE, size("header") - 1)
    )
    status = (
        when(content.rlike(_EMPTY_FILE_REGEX), "empty")
        .when(~is_well_formed, "malformed")
        .when(size(_missing_columns()) > 0, "missing_columns")
        .otherwise("ok")
    )
    return with_columns_once(_with_header(files_df), {"status": status})


def _extract_file_bodies(accepted_df: DataFrame) -> DataFrame:
    """Return each accepted file's data records, column positions and flag format."""
    positions = struct(
        *(
            expr(f"int(array_position(header, '{name}')) - 1 AS {name}")
            for name in RAW_FIELDS
        )
    )
    data_records = F.slice(_split_records(), 2, octet_length("content"))
    bodies_df = _with_header(accepted_df).select(
        "path", positions.alias("positions"), data_records.alias("records")
    )

    def has_boolean_or_empty_flag(record: Column) -> Column:
        flag = get(_split_fields(record), col("positions.is_flood"))
        return coalesce(flag.rlike(r'\A"?(?:True|False)?"?\z'), lit(True))

    return bodies_df.withColumn(
        "has_word_flags", forall("records", has_boolean_or_empty_flag)
    )


def _split_records() -> Column:
    return regexp_extract_all("content", lit(_RECORD_REGEX), 0)


def _missing_columns() -> Column:
    return array_except(lit(sorted(RAW_FIELDS)), col("header"))


def _split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_REGEX}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _get_field(fields: Column, position: Column) -> Column:
    return _unquote(get(fields, position))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
