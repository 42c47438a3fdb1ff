"""Strict parsers for raw string columns. Malformed values become null.

Spark's casts are too lenient on their own: they accept ``1d`` and ``0x1p3`` as numbers and
``2025-10`` as a timestamp. A regex therefore validates the format, and the cast only converts the
value. Regex matching dominates the per-row cost of most jobs, so a fast path casts directly
when a few byte comparisons rule out every format that the cast would wrongly accept.
"""

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    left,
    length,
    lit,
    substring_index,
    timestamp_add,
    try_to_timestamp,
    unix_seconds,
    when,
)

# Missing-value markers. Matching is case-sensitive because "Na" and "Nan" are province names.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "None")
NO_PROVINCE = "nan"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER = rf"\A{_PADDING}[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+{_PADDING}\z"
_YEARS_1678_TO_2261 = r"(?:2[01]\d\d|22[0-5]\d|226[01]|1[7-9]\d\d|16[89]\d|167[89])"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_LOCAL_TIME = (
    rf"\A{_PADDING}({_YEARS_1678_TO_2261}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d)?+)?+)"
    rf"(?:(?<=:\d\d){_ZONE})?+{_PADDING}\z"
)
_ISO_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_CLOCK = r"T\d\d:\d\d:\d\d"


def is_missing(field: str) -> Column:
    """Check whether the untrimmed field is null or exactly matches one of the ``MISSING_TOKENS``."""
    return expr(_is_missing_sql(_cast_string_sql(field)))


def province_name(field: str) -> Column:
    """Trim the province name. Missing names map to one placeholder so their readings are still counted."""
    text = _cast_string_sql(field)
    return expr(f"""CASE
        WHEN {_is_missing_sql(text)} THEN '{NO_PROVINCE}'
        WHEN {text} BETWEEN '!' AND '~' AND {_last_byte_between_sql(text, '!', '~')} THEN {text}
        ELSE {_strip_whitespace_sql(text)}
    END""")


def number(field: str) -> Column:
    """Parse a finite ASCII decimal number with optional sign, exponent and surrounding whitespace."""
    text = _cast_string_sql(field)
    # For strings that start and end with a digit, hexadecimal is the only format the cast wrongly accepts.
    is_decimal = f"NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    is_safe_to_cast = f"{text} BETWEEN '0' AND ':' AND {_last_byte_between_sql(text, '0', '9')} AND {is_decimal}"
    return expr(
        _finite_value_sql(
            f"if({is_safe_to_cast}, {text}, {_numeric_text_or_null_sql(text)})"
        )
    )


def parse_flag(field: str) -> Column:
    """Parse a numeric flag: 1 for numbers >= 1 and 0 for all other numbers."""
    text = _cast_string_sql(field)
    return expr(
        f"CASE {text} WHEN '0' THEN 0 WHEN '1' THEN 1 ELSE int({_finite_value_sql(_numeric_text_or_null_sql(text))} >= 1) END"
    )


def normalize_boolean_text(text: Column) -> Column:
    """Map ``True`` and ``False`` to the numeric strings that ``parse_flag`` accepts."""
    return when(text == "True", "1").when(text == "False", "0")


def local_time(field: str) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm[:ss]]`` as ``timestamp_ntz``, ignoring any zone offset after the time."""
    text = _cast_string_sql(field)
    # Padding these lengths out to fractional seconds makes the cast reject zone suffixes and single-digit fields.
    padded_sql = f"""CASE octet_length({text})
        WHEN 19 THEN {text} || '.0'
        WHEN 16 THEN {text} || ':00.0'
        WHEN 10 THEN {text} || ' 00:00:00.0'
    END"""
    has_year = (
        f"{text} BETWEEN '1678' AND '2262' AND {_byte_at_sql(text, 5)} = binary('-')"
    )
    fast_path_sql = f"if({has_year} AND {_last_byte_between_sql(text, '0', '9')}, {padded_sql}, NULL)"
    fallback_sql = f"regexp_extract({text}, r'{_LOCAL_TIME}', 1)"
    return expr(
        f"try_cast(nullif(coalesce({fast_path_sql}, {fallback_sql}), '') AS timestamp_ntz)"
    )


def normalize_timestamp_text(field: str, formats: Sequence[str]) -> Column:
    """Convert values matching any of ``formats`` to ISO strings with second precision. Leave others unchanged."""
    # Parse as UTC so that no local time falls into a DST gap.
    utc_text = expr(f"{_strip_whitespace_sql(_cast_string_sql(field))} || ' Z'")
    parsed_ts = coalesce(
        *(try_to_timestamp(utc_text, lit(f"{pattern} X")) for pattern in formats)
    )
    local_ts = timestamp_add(
        "SECOND", unix_seconds(parsed_ts), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return coalesce(local_ts.cast("string"), expr(_cast_string_sql(field)))


def may_be_in_date_range(field: str, start_date: date, end_date: date) -> Column:
    """Build a prefilter that rejects only strings ``local_time`` cannot parse to a time in the inclusive date range.

    ISO dates sort lexicographically, so the predicate is pushed down to the file scan and avoids most parsing.
    Strings with leading whitespace sort before or after all digits and always pass the filter.
    """
    text = _cast_string_sql(field)
    upper_bound = f"{end_date}{chr(sys.maxunicode)}"
    return expr(
        f"({text} >= '{start_date}' AND {text} < '{upper_bound}') OR {text} < '0' OR {text} > '~'"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(rf"\A{_ISO_DAY}\z"), text.try_cast("date"))


def iso_day_of(text: Column) -> Column:
    """Extract the date from a ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss`` string."""
    return when(
        text.rlike(rf"\A{_ISO_DAY}(?:{_ISO_CLOCK})?\z"),
        text.try_cast("timestamp_ntz").cast("date"),
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with microsecond precision. The zone defaults to UTC, not the session time zone."""
    pattern = rf"\A{_ISO_DAY}{_ISO_CLOCK}(?:\.\d{{1,6}})?"
    zoned_text = when(text.rlike(rf"{pattern}{_ZONE}\z"), text).when(
        text.rlike(rf"{pattern}\z"), concat(text, lit("Z"))
    )
    return zoned_text.try_cast("timestamp")


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if there is no slash."""
    return left(path, length(path) - length(file_name(path)) - 1)


def _cast_string_sql(field: str) -> str:
    return f"string(`{field}`)"


def _is_missing_sql(text: str) -> str:
    max_token_length = max(map(len, MISSING_TOKENS))
    return f"({text} IS NULL OR octet_length({text}) <= {max_token_length} AND {text} IN {MISSING_TOKENS})"


def _byte_at_sql(text: str, position: int) -> str:
    return f"substring(binary({text}), {position}, 1)"


def _last_byte_between_sql(text: str, lower: str, upper: str) -> str:
    return f"{_byte_at_sql(text, -1)} BETWEEN binary('{lower}') AND binary('{upper}')"


def _strip_whitespace_sql(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace. Plain ``trim`` removes only spaces."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def _numeric_text_or_null_sql(text: str) -> str:
    return f"if({text} RLIKE r'{_NUMBER}', {_strip_whitespace_sql(text)}, NULL)"


def _finite_value_sql(text: str) -> str:
    """Build SQL that casts to a finite double or null.

    Modulo infinity preserves finite values and turns the rest into NaN, so only one cast is needed.
    """
    return f"nanvl(try_cast({text} AS double) % double('Infinity'), NULL)"
