"""Read CSV files of any size that share a header as one dataset, failing if any file is malformed.

Spark's CSV reader consumes the rest of a file after an unclosed quote, and truncates records with
too many fields, which misaligns their values. A line-level validation pass therefore runs first. It
also detects files with multiline quoted fields; only those need a non-splittable ``multiLine`` read.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    first,
    lag,
    last,
    lead,
    least,
    left,
    lit,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    replace,
    struct,
    when,
)

from spatewatch.filesystem import FileSystem, literal_glob
from spatewatch.sources.listing import list_files, stage_readable_copies, scanned_path

log = logging.getLogger(__name__)

# Struct column holding the ``path`` and ``modified_at`` of each record's source file.
ORIGIN_COLUMN = "_origin"

_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
_MAX_REPORTED_ERRORS = 5

# A quote opens a quoted field only at the start of the field. Elsewhere it is literal, as in: 5" pipe
_QUOTED_TEXT_REGEX = r'(?:[^"]++|"")*+'
_FIELD_REGEX = rf'(?>"{_QUOTED_TEXT_REGEX}"|(?!")[^,]*+)'
_COMPLETE_RECORD_REGEX = rf"\A{_FIELD_REGEX}(?:,{_FIELD_REGEX})*+\z"
_UNTERMINATED_RECORD_REGEX = rf'\A(?:{_FIELD_REGEX},)*+"{_QUOTED_TEXT_REGEX}\z'


class MalformedCsvError(ValueError):
    """CSV files have broken quoting, or a record with more fields than the header."""


def is_csv_name(name: str) -> bool:
    return name.lower().endswith(_CSV_EXTENSIONS)


def read_csv_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read one file (any extension) or all CSV files under a directory as strings, adding ``ORIGIN_COLUMN``.

    Skipped files are logged. A file with a mismatched header fails the read instead of being
    mapped by position; use ``csv_files`` for directories whose headers differ.
    """
    listed_paths = _list_csv_files(spark, path)
    original_by_copy = stage_readable_copies(spark, listed_paths)
    paths = sorted(set(listed_paths) - set(original_by_copy.values())) + list(
        original_by_copy
    )
    options = {"header": True, "escape": '"', "enforceSchema": False}
    schema = spark.read.csv(_to_literal_globs(paths), **options).schema
    multiline_paths = _find_multiline_files(spark, paths, max(len(schema), 1))

    source_path = scanned_path()
    if original_by_copy:
        source_path = coalesce(
            map_from_arrays(
                lit(list(original_by_copy)), lit(list(original_by_copy.values()))
            )[source_path],
            source_path,
        )
    origin = struct(
        source_path.alias("path"),
        col("_metadata.file_modification_time").alias("modified_at"),
    )
    dfs = [
        spark.read.csv(
            _to_literal_globs(group_paths), schema, multiLine=is_multiline, **options
        ).withColumn(ORIGIN_COLUMN, origin)
        for is_multiline in (False, True)
        if (
            group_paths := [
                path for path in paths if (path in multiline_paths) == is_multiline
            ]
        )
    ]
    return reduce(DataFrame.union, dfs)


def _list_csv_files(spark: SparkSession, path: str) -> list[str]:
    fs = FileSystem(spark, path)
    if not fs.facts(path).is_folder:
        return [fs.qualified(path)]
    csv_paths, skipped_paths = list_files(spark, path, is_csv_name)
    for skipped_path in skipped_paths:
        log.warning("Leaving out %s, which is not named like a CSV file", skipped_path)
    if not csv_paths:
        raise FileNotFoundError(f"There is no CSV file in {path}")
    return csv_paths


def _find_multiline_files(
    spark: SparkSession, paths: Sequence[str], field_count: int
) -> set[str]:
    """Return the files with multiline quoted fields. Raise ``MalformedCsvError`` if any file is malformed."""
    line = col("line")
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    is_valid_record = line.rlike(
        rf"\A{_FIELD_REGEX}(?:,{_FIELD_REGEX}){{0,{field_count - 1}}}+\z"
    )
    needs_check = line.contains('"') | (comma_count >= field_count)
    candidate_paths = [
        row.path
        for row in _read_lines(spark, paths)
        .filter(needs_check & ~is_valid_record)
        .select("path")
        .distinct()
        .collect()
    ]
    if candidate_paths:
        errors_df = _find_first_parse_errors(
            _read_lines(spark, candidate_paths).filter(needs_check), field_count
        )
        if reported_errors := errors_df.orderBy("path").head(_MAX_REPORTED_ERRORS):
            raise MalformedCsvError(
                "; ".join(
                    f"{path} has {error}: {text!r}"
                    for path, error, text in reported_errors
                )
            )
    return set(candidate_paths)


def _find_first_parse_errors(lines_df: DataFrame, field_count: int) -> DataFrame:
    """Track quote state across lines and return the first parse error in each file.

    File blocks are processed independently, so only one summary per block is shuffled to the file's task.
    """
    file_window = Window.partitionBy("path").orderBy("block")
    end_states = {
        "from_outside": col("if_outside.ends_inside"),
        "from_inside": col("if_inside.ends_inside"),
    }
    blocks_df = (
        _with_quote_state(
            _summarize_blocks(lines_df, field_count).withColumns(end_states),
            file_window,
            lit(False),
        )
        .selectExpr(
            "path", "block", "if(begins_inside, if_inside, if_outside) AS summary"
        )
        .select("path", "block", "summary.*")
        .withColumn(
            "continued",
            last("tail", True).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    separator_count = col("continued.separators") + F.sum("head").over(
        Window.partitionBy("path", "continued.start")
    )
    is_unclosed = col("ends_inside") & lead("block").over(file_window).isNull()
    first_error = least(
        col("fault"),
        _parse_error_when(is_unclosed, "last_line", 1, "a quote that is never closed"),
        _too_many_fields_error(separator_count, "continued.start", field_count),
    )
    errors_df = blocks_df.withColumn("fault", first_error).filter("fault IS NOT NULL")
    return (
        errors_df.groupBy("path")
        .agg(F.min("fault").alias("first"))
        .select("path", "first.fault", "first.place.text")
    )


def _summarize_blocks(lines_df: DataFrame, field_count: int) -> DataFrame:
    """Summarize each block for both initial quote states, as ``if_outside`` and ``if_inside``.

    A summary holds the first error (``fault``), the ``last_line``, the final quote state (``ends_inside``), the
    number of separators added to an earlier block's record (``head``), and the last record started (``tail``).
    """
    line = col("line")
    entered_inside = col("entered_inside")
    location = struct("block", "serial", left(line, lit(80)).alias("text"))
    line_columns = {"place": location}
    for quote_state, text in (("outside", line), ("inside", concat(lit('"'), line))):
        line_columns[f"from_{quote_state}"] = _ends_in_quotes(text)
        line_columns[f"separators_{quote_state}"] = regexp_count(
            text, lit(rf"\G{_FIELD_REGEX},")
        )
    annotated_df = (
        lines_df.withColumn("serial", monotonically_increasing_id())
        .withColumns(line_columns)
        .drop("line")
    )
    exploded_df = annotated_df.repartition("path", "block").withColumn(
        "entered_inside", explode(lit([False, True]))
    )

    group_keys = ("path", "block", "entered_inside")
    block_window = Window.partitionBy(*group_keys).orderBy("serial")
    states_df = (
        _with_quote_state(exploded_df, block_window, entered_inside)
        .withColumn("record", count_if(~col("begins_inside")).over(block_window))
        .withColumn(
            "separators",
            expr("if(begins_inside, separators_inside, separators_outside)"),
        )
        .withColumn(
            "separators",
            F.sum("separators").over(Window.partitionBy(*group_keys, "record")),
        )
    )
    quoting_error = _parse_error_when(
        expr("if(begins_inside, from_inside, from_outside) IS NULL"),
        "place",
        0,
        "broken quoting",
    )
    summary = struct(
        F.min(
            least(
                quoting_error,
                _too_many_fields_error(col("separators"), "place", field_count),
            )
        ).alias("fault"),
        F.max("place").alias("last_line"),
        max_by("ends_inside", "serial").alias("ends_inside"),
        expr("max(if(record = 0, separators, 0))").alias("head"),
        expr("max(if(begins_inside, NULL, struct(place AS start, separators)))").alias(
            "tail"
        ),
    )
    summaries_df = states_df.groupBy(*group_keys).agg(summary.alias("summary"))
    return summaries_df.groupBy("path", "block").agg(
        first(when(~entered_inside, col("summary")), True).alias("if_outside"),
        first(when(entered_inside, col("summary")), True).alias("if_inside"),
    )


def _with_quote_state(
    segments_df: DataFrame, window: WindowSpec, starts_inside: Column
) -> DataFrame:
    """Add ``begins_inside`` and ``ends_inside`` to lines or blocks, based on ``from_outside`` and ``from_inside``.

    Most segments end in the same state regardless of their initial state, or are valid from only one.
    These fix the quote state, and the segments after them either preserve or toggle it.
    """
    known_state = expr(
        "if(from_outside != from_inside, NULL, coalesce(from_outside, from_inside, false))"
    )
    return (
        segments_df.withColumn(
            "flipped",
            count_if(expr("from_outside AND NOT from_inside")).over(window) % 2 == 1,
        )
        .withColumn(
            "anchor", last(known_state != col("flipped"), ignorenulls=True).over(window)
        )
        .withColumn("ends_inside", coalesce("anchor", starts_inside) != col("flipped"))
        .withColumn(
            "begins_inside", coalesce(lag("ends_inside").over(window), starts_inside)
        )
    )


def _parse_error_when(
    condition: Column, location_col: str, precedence: int, message: str
) -> Column:
    """Build an error struct where ``condition`` holds. Errors sort by line, then by ``precedence``."""
    fields = (
        col(location_col).alias("place"),
        lit(precedence).alias("precedence"),
        lit(message).alias("fault"),
    )
    return when(condition, struct(*fields))


def _too_many_fields_error(
    separator_count: Column, location_col: str, field_count: int
) -> Column:
    return _parse_error_when(
        separator_count >= field_count,
        location_col,
        2,
        f"a record with more than {field_count} fields",
    )


def _ends_in_quotes(text: Column) -> Column:
    """Return whether text that starts a record ends inside quotes, or null if its quoting is invalid."""
    return when(text.rlike(_COMPLETE_RECORD_REGEX), False).when(
        text.rlike(_UNTERMINATED_RECORD_REGEX), True
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines_df = spark.read.text(_to_literal_globs(paths))
    return lines_df.select(scanned_path(), "_metadata.file_block_start", "value").toDF(
        "path", "block", "line"
    )


def _to_literal_globs(paths: Sequence[str]) -> list[str]:
    return list(map(literal_glob, paths))
