"""Readers for Parquet datasets, CSV datasets and directories of text files."""

from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    initcap,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    to_json,
    xxhash64,
)

from spatewatch.filesystem import FileSystem, base_name, literal_glob
from spatewatch.functions.parsing import (
    normalize_timestamp_text,
    normalize_boolean_text,
)
from spatewatch.schemas import TEXT_FILE_SCHEMA
from spatewatch.sources.csv_datasets import ORIGIN_COLUMN, is_csv_name, read_csv_dataset
from spatewatch.sources.listing import list_files, stage_readable_copies, scanned_path
from spatewatch.workspace import create_report_df

# By default, a file stream silently skips files more than a week older than the latest one it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

CSV_GLOB = "*.[cC][sS][vV]"

_PARQUET_MAGIC = b"PAR1"
_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SKIPPED_FILE_SCHEMA = {"path": "string", "millis": "bigint", "copy": "string"}
_DUPLICATE_CHUNK_SIZE = 10_000


@dataclass(frozen=True)
class ParseOptions:
    """Input formats to accept in addition to ISO dates, numeric flags, and ``True`` and ``False``.

    ``date_formats`` are Spark datetime patterns such as ``M/d/yyyy[ H:mm]``, tried in order.
    """

    date_formats: Sequence[str] = ()
    flags_in_any_case: bool = False


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset, a CSV file (any extension) or a CSV directory. CSV fields are read as strings."""
    if _is_csv(spark, path):
        return read_csv_dataset(spark, path).drop(ORIGIN_COLUMN)
    return spark.read.parquet(literal_glob(path))


def read_observations(
    spark: SparkSession,
    path: str,
    parse_options: ParseOptions = ParseOptions(),
    ids: bool = True,
) -> DataFrame:
    """Read an observations dataset and add any missing ingestion metadata columns.

    For Parquet, ``row_id`` is derived from the file path and row index. For CSV, it is derived from the file
    name, the field values and an index among exact duplicates, so it does not depend on how Spark splits the
    files. Finding duplicates requires a shuffle, which jobs that need no row IDs can skip with ``ids=False``.
    """
    is_csv = _is_csv(spark, path)
    if is_csv:
        df, metadata_exprs = (
            _normalize_boolean_flags(read_csv_dataset(spark, path), parse_options),
            {},
        )
        path_col = f"{ORIGIN_COLUMN}.path"
        modified_col = f"{ORIGIN_COLUMN}.modified_at"
    else:
        path_col = "_metadata.file_path"
        modified_col = "_metadata.file_modification_time"
        df, metadata_exprs = spark.read.parquet(literal_glob(path)), {
            "row_id": f"xxhash64({path_col}, _metadata.row_index)"
        }
    if is_csv and ids and "row_id" not in df.columns:
        df = _with_content_ids(
            df, FileSystem(spark, path).qualified(path).rpartition("/")[0]
        )
    metadata_exprs |= {
        "source_path": path_col,
        "received_at": f"CAST({modified_col} AS timestamp_ntz)",
    }
    column_updates = {
        name: F.expr(expr)
        for name, expr in metadata_exprs.items()
        if name not in df.columns
    }
    if parse_options.date_formats and "date" in df.columns:
        column_updates["date"] = normalize_timestamp_text(
            "date", parse_options.date_formats
        )
    return (df.withColumns(column_updates) if column_updates else df).drop(
        ORIGIN_COLUMN
    )


def read_text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read each matching file, even if empty, as a row of ``path``, ``modified_at`` and ``content``.

    Queries that do not use ``content`` only list the files, and a filter on ``path`` opens only the matching file.
    """
    visible_df = _read_visible_text_files(spark, folder, pattern)
    return visible_df.union(_read_remaining_files(visible_df, folder, pattern))


def read_skipped_text_files(
    spark: SparkSession, folder: str, pattern: str
) -> DataFrame:
    """Read the subset of ``read_text_files`` that Spark's file sources skip: empty and ``_``-prefixed files."""
    return _read_remaining_files(
        _read_visible_text_files(spark, folder, pattern), folder, pattern
    )


def stream_text_files(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream each incoming file once, excluding those covered by ``read_skipped_text_files``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_DDL)
    reader = reader.options(
        pathGlobFilter=pattern,
        maxFilesPerTrigger=files_per_batch,
        **FILE_STREAM_OPTIONS,
    )
    return _decode_binary_files(reader.load(folder))


def _is_csv(spark: SparkSession, path: str) -> bool:
    """Treat a file as CSV unless it has Parquet's extension or magic bytes. Classify a directory by its shallowest data files' extensions."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"There is no dataset at {path}")
    if path.endswith(".parquet"):
        return False
    if not fs.facts(path).is_folder:
        return fs.read(path, len(_PARQUET_MAGIC)) != _PARQUET_MAGIC
    for level in fs.levels(path):
        if any(
            is_csv_name(base_name(entry)) and not fs.facts(entry).is_folder
            for entry in level
        ):
            return True
        if any(entry.endswith(".parquet") for entry in level):
            break
    return False


def _with_content_ids(df: DataFrame, root: str) -> DataFrame:
    """Add a content-based ``row_id``. Duplicates are counted, then exploded in two steps, to number any amount without sorting them.

    Each partition's distinct records are restored to read order, since the order after a shuffle is nondeterministic.
    """
    relative_path = substr(col(f"{ORIGIN_COLUMN}.path"), lit(len(root) + 1))
    hashed_df = df.withColumn(
        "row_id", xxhash64(to_json(struct("*").withField(ORIGIN_COLUMN, relative_path)))
    )
    duplicate_count = col("_copies")
    duplicate_index = col("_copy")
    return (
        hashed_df.withColumn("_place", monotonically_increasing_id())
        .groupBy(*(f"`{column.replace('`', '``')}`" for column in hashed_df.columns))
        .agg(count("*").alias("_copies"), F.min("_place").alias("_place"))
        .sortWithinPartitions("_place")
        .withColumn(
            "_copy",
            explode(sequence(lit(1), duplicate_count, lit(_DUPLICATE_CHUNK_SIZE))),
        )
        .withColumn(
            "_copy",
            explode(
                sequence(
                    duplicate_index,
                    least(duplicate_count, duplicate_index + _DUPLICATE_CHUNK_SIZE - 1),
                )
            ),
        )
        .withColumn("row_id", xxhash64("row_id", duplicate_index))
        .drop("_copies", "_copy", "_place")
    )


def _normalize_boolean_flags(df: DataFrame, parse_options: ParseOptions) -> DataFrame:
    """Convert True and False to 1 and 0 if no other flag values occur. The scan stops at the first other value."""
    flag = initcap("is_flood") if parse_options.flags_in_any_case else col("is_flood")
    if (
        "is_flood" not in df.columns
        or not df.filter(~flag.isin("", "True", "False")).isEmpty()
    ):
        return df
    return df.withColumn("is_flood", normalize_boolean_text(flag))


def _read_visible_text_files(
    spark: SparkSession, folder: str, pattern: str
) -> DataFrame:
    if not FileSystem(spark, folder).exists(folder):
        raise FileNotFoundError(f"There is no folder at {folder}")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return _decode_binary_files(reader.load(literal_glob(folder)))


def _read_remaining_files(
    visible_df: DataFrame, folder: str, pattern: str
) -> DataFrame:
    spark = visible_df.sparkSession
    visible_paths = {row.path for row in visible_df.select("path").collect()}
    fs, (listed_paths, _) = FileSystem(spark, folder), list_files(
        spark, folder, lambda name: fnmatchcase(name, pattern)
    )
    skipped_files = {
        path: status
        for path in listed_paths
        if path not in visible_paths and not (status := fs.facts(path)).is_folder
    }
    copy_by_original = {
        original: copy
        for copy, original in stage_readable_copies(spark, skipped_files).items()
    }
    rows = [
        {
            "path": path,
            "millis": status.modified_millis,
            "copy": copy_by_original.get(path),
        }
        for path, status in skipped_files.items()
        if path in copy_by_original or not status.size
    ]
    if not rows:
        return create_report_df(spark, [], TEXT_FILE_SCHEMA).limit(0)
    staged_df = _decode_binary_files(
        spark.read.format("binaryFile").load(
            list(map(literal_glob, copy_by_original.values()))
        )
    )
    contents_df = staged_df.selectExpr("path AS copy", "content")
    joined_df = create_report_df(spark, rows, _SKIPPED_FILE_SCHEMA).join(
        contents_df, "copy", "left"
    )
    return joined_df.selectExpr(
        "path",
        "timestamp_millis(millis) AS modified_at",
        "coalesce(content, '') AS content",
    )


def _decode_binary_files(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        scanned_path().alias("path"),
        col("modificationTime").alias("modified_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )
