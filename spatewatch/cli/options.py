"""Shared CLI option definitions and helpers that build library objects from parsed options."""

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spatewatch.cli.streams import STREAM_JOBS
from spatewatch.operators.history import DEFAULT_LOOKBACK_DAYS
from spatewatch.operators.province_scores import DEFAULT_MIN_SAMPLES
from spatewatch.operators.selections import ALL_LOCATIONS, DEFAULT_MAP_POINTS
from spatewatch.plans.risk_run import RunSettings
from spatewatch.queries.catalog import all_queries
from spatewatch.sinks.database import RiskDatabase
from spatewatch.sinks.risk_table import RiskStore, RiskTable
from spatewatch.sources.datasets import ParseOptions, read_observations
from spatewatch.sources.snapshots import SNAPSHOT_PATTERN

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "DAY"}

OPTIONS = {
    "dataset": {
        "help": "observations: a CSV file of any name, a folder of CSV files with one header, or Parquet"
    },
    "folder": {"help": "the folder to read"},
    "job": {
        "choices": STREAM_JOBS,
        "help": " ".join(f"{name}: {job.__doc__}" for name, job in STREAM_JOBS.items()),
    },
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "--output": {"required": True, "metavar": "FOLDER", "help": "where the results go"},
    "--date-format": {
        "action": "append",
        "metavar": "PATTERN",
        "help": "also read dates like 'yyyy/MM/dd[ HH:mm]' or 'yyyy-MM-dd HH:mm:ss.SSSSSS'; may be repeated",
    },
    "--flags-in-any-case": {
        "action": "store_true",
        "help": "read TRUE and true in CSV like True, and so with False",
    },
    "--centroids": {
        "metavar": "PATH",
        "help": "a table of province, lon and lat (default: 15 Thai provinces)",
    },
    "--start": {
        **_DATE_ARGUMENT,
        "help": "the first day to score; counts only together with --end",
    },
    "--end": {**_DATE_ARGUMENT, "help": "the last day to score"},
    "--now": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "act as if it were this time",
    },
    "--min-samples": {
        "type": int,
        "default": DEFAULT_MIN_SAMPLES,
        "help": "readings that a province needs",
    },
    "--risk-table": {
        "metavar": "PATH_OR_URL",
        "help": "a folder of Parquet files, or the JDBC URL of a database",
    },
    "--schema": {"default": RiskDatabase.schema, "help": "the schema in the database"},
    "--table": {"default": RiskDatabase.table, "help": "the table in the database"},
    "--strict": {
        "action": "store_true",
        "help": "fail if there is no risk table or it cannot be written",
    },
    "--snapshots": {"metavar": "FOLDER", "help": "GeoJSON snapshots to fall back on"},
    "--snapshot-pattern": {
        "default": SNAPSHOT_PATTERN,
        "help": "their file names (default: %(default)s)",
    },
    "--lookback-days": {
        "type": int,
        "default": DEFAULT_LOOKBACK_DAYS,
        "help": "how old a shown record may be",
    },
    "--events": {
        "metavar": "FOLDER",
        "help": "the output of the events command, to read instead of the dataset",
    },
    "--day": {**_DATE_ARGUMENT, "help": "the day to show (default: the newest)"},
    "--location": {
        "default": ALL_LOCATIONS,
        "help": "the province to show (default: all)",
    },
    "--hours": {"type": int, "nargs": "*", "help": "the hours to show (default: all)"},
    "--max-points": {
        "type": int,
        "default": DEFAULT_MAP_POINTS,
        "help": "the most events on the map",
    },
    "--delivery": {
        "metavar": "NAME",
        "help": "a name under which this input is taken in only once",
    },
    "--redo": {
        **_DATE_ARGUMENT,
        "nargs": "*",
        "default": (),
        "help": "days to score afresh",
    },
    "--model": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the model is kept",
    },
    "--lines": {
        "action": "store_true",
        "help": "write one feature per line instead, which suits runs of any size",
    },
    "--interval": {
        "help": "keep running, with a batch every '1 minute' or so (default: catch up and end)"
    },
    "--since": {
        **_DATE_ARGUMENT,
        "help": "for alerts: the first day to watch; earlier days set the bounds",
    },
}

READING_OPTIONS = ("dataset", "--date-format", "--flags-in-any-case")
DATASET_OPTIONS = (*READING_OPTIONS, "--centroids")
WINDOW_OPTIONS = ("--start", "--end", "--now", "--min-samples")
SELECTION_OPTIONS = ("--day", "--location", "--hours", "--max-points")
STORE_OPTIONS = ("--risk-table", "--schema", "--table")
SOURCE_OPTIONS = (
    *STORE_OPTIONS,
    "--lookback-days",
    "--snapshots",
    "--snapshot-pattern",
)


def get_parse_options(options: Namespace) -> ParseOptions:
    return ParseOptions(options.date_format or (), options.flags_in_any_case)


def dataset_of(spark: SparkSession, options: Namespace, ids: bool = True) -> DataFrame:
    return read_observations(spark, options.dataset, get_parse_options(options), ids)


def resolve_now(options: Namespace) -> datetime:
    return options.now or datetime.now().astimezone()


def get_run_settings(options: Namespace) -> RunSettings:
    return RunSettings(
        options.start, options.end, resolve_now(options).date(), options.min_samples
    )


def create_risk_store(spark: SparkSession, options: Namespace) -> RiskStore:
    """Return a database-backed risk store for a JDBC URL, otherwise a Parquet-backed one."""
    if not options.risk_table:
        raise ValueError("This command needs --risk-table")
    if options.risk_table.startswith("jdbc:"):
        return RiskDatabase(spark, options.risk_table, options.schema, options.table)
    return RiskTable(spark, options.risk_table)
