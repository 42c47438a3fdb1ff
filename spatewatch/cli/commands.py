"""CLI command handlers. Each function's docstring is used as the command's help text."""

import json
from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from spatewatch.cli.options import (
    DATASET_OPTIONS,
    READING_OPTIONS,
    SELECTION_OPTIONS,
    SOURCE_OPTIONS,
    STORE_OPTIONS,
    WINDOW_OPTIONS,
    dataset_of,
    resolve_now,
    get_run_settings,
    get_parse_options,
    create_risk_store,
)
from spatewatch.cli.streams import STREAM_JOBS
from spatewatch.filesystem import base_name
from spatewatch.models.flood_chance import (
    train_flood_classifier,
    with_flood_probability,
)
from spatewatch.models.logistic import LogisticModel
from spatewatch.operators.cleaning import valid_readings
from spatewatch.operators.selections import Selection
from spatewatch.plans import event_page, intake, source_chain, upkeep
from spatewatch.plans.backfill import backfill_daily_runs, daily_runs_table
from spatewatch.plans.daily_totals import DailyTotalsTable
from spatewatch.plans.dashboard import build_page_content
from spatewatch.plans.risk_run import run_risk_job
from spatewatch.queries.catalog import all_queries
from spatewatch.sinks.snapshots import write_feature_lines
from spatewatch.sources.centroids import read_centroids
from spatewatch.sources.datasets import CSV_GLOB, read_text_files
from spatewatch.sources.snapshots import SNAPSHOT_PATTERN
from spatewatch.streaming.runtime import StreamRun


def run(spark: SparkSession, options: Namespace) -> None:
    """Score the provinces, write a GeoJSON snapshot, append to the risk table and print a summary."""
    summary = run_risk_job(
        spark,
        options.dataset,
        read_centroids(spark, options.centroids),
        get_run_settings(options),
        options.output,
        store=create_risk_store(spark, options) if options.risk_table else None,
        strict=options.strict,
        detected_at=resolve_now(options),
        spelling=get_parse_options(options),
    )
    print(summary.to_json())


def page(spark: SparkSession, options: Namespace) -> None:
    """Write the tables for one dashboard page to a new directory as JSON Lines."""
    centroids = read_centroids(spark, options.centroids)
    now = resolve_now(options)
    load_dataset = partial(dataset_of, spark, options, ids=False)
    dataset_name = base_name(options.dataset)
    sources = []
    if options.risk_table:
        sources.append(
            source_chain.make_table_source(
                create_risk_store(spark, options).read, now, options.lookback_days
            )
        )
    if options.snapshots:
        load_snapshots = partial(
            read_text_files, spark, options.snapshots, options.snapshot_pattern
        )
        sources.append(
            source_chain.make_snapshot_source(load_snapshots, options.snapshot_pattern)
        )
    sources.append(
        source_chain.make_dataset_source(
            load_dataset, centroids, dataset_name, get_run_settings(options), now
        )
    )

    def load_event_page() -> event_page.EventPage:
        if options.events:
            return event_page.EventPage.from_folder(options.events, centroids)
        return event_page.EventPage.from_observations(
            dataset_of(spark, options), centroids
        )

    selection = Selection(options.day, options.location, options.hours)
    content = build_page_content(
        sources, load_event_page, selection, options.max_points
    )
    for table_name, df in content.tables.items():
        df.write.json(f"{options.output}/{table_name}", ignoreNullFields=False)
    source_metadata = {
        "risk_source": content.risk_source,
        "snapshot_path": content.snapshot_path,
    }
    _print_json(view=content.view, **source_metadata, tables=list(content.tables))


def events(spark: SparkSession, options: Namespace) -> None:
    """Write all scored events and their hourly summary, partitioned by date so a page scans only one day."""
    event_page.rebuild_page_tables(
        dataset_of(spark, options),
        read_centroids(spark, options.centroids),
        options.output,
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append valid readings from CSV files with varying headers to a table, and report rejected files."""
    files_df = read_text_files(spark, options.folder, CSV_GLOB)
    intake.ingest_csv_files(
        files_df,
        f"{options.output}/readings",
        f"{options.output}/refused_files",
        options.delivery,
    )


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Append the rows that jobs would drop to a quarantine table, with their rejection reasons."""
    centroids = read_centroids(spark, options.centroids)
    intake.quarantine_invalid_rows(
        dataset_of(spark, options), centroids, options.output, options.delivery
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill historical daily runs, skipping dates that have already been processed."""
    centroids = read_centroids(spark, options.centroids)
    table = daily_runs_table(spark, options.output)
    observations_df = dataset_of(spark, options, ids=False)
    days_written = backfill_daily_runs(
        observations_df, centroids, table, options.min_samples, options.redo
    )
    _print_json(days_written=[day.isoformat() for day in days_written])


def totals(spark: SparkSession, options: Namespace) -> None:
    """Merge a delivery into the daily province totals table. The delivery name defaults to the dataset path."""
    readings_df = valid_readings(dataset_of(spark, options, ids=False))
    _print_json(
        merged=DailyTotalsTable(spark, options.output).merge(
            readings_df, options.delivery or options.dataset
        )
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Train a flood classifier on all valid readings in a dataset and save the model."""
    model = train_flood_classifier(
        valid_readings(dataset_of(spark, options, ids=False))
    )
    if model is None:
        raise ValueError("The dataset has no valid reading to learn from")
    model.save(spark, options.model)


def predict(spark: SparkSession, options: Namespace) -> None:
    """Predict each valid reading's flood probability with a saved model and write the results to a new directory."""
    model = LogisticModel.load(spark, options.model)
    with_flood_probability(
        valid_readings(dataset_of(spark, options)), model
    ).write.parquet(options.output)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of the risk table with duplicates from reruns removed, and print its path."""
    _print_json(
        risk_table=upkeep.compact_history(
            create_risk_store(spark, options).read(), options.output
        ).newest_version()
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the risk table as GeoJSON, with one document per run."""
    write_fn = write_feature_lines if options.lines else upkeep.export_snapshots
    write_fn(create_risk_store(spark, options).read(), options.output)


def recover(spark: SparkSession, options: Namespace) -> None:
    """Restore missing risk table records from a directory of snapshots."""
    files_df = read_text_files(spark, options.folder, SNAPSHOT_PATTERN)
    _print_json(
        rows_inserted=upkeep.recover_from_snapshots(
            files_df, create_risk_store(spark, options), utm=True
        ).count()
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job that processes new files in a directory."""
    run_config = StreamRun(
        f"{options.output}/checkpoints/{options.job}", options.interval
    )
    STREAM_JOBS[options.job](spark, options, run_config).awaitTermination()


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables and write the result to a new directory."""
    all_queries()[options.query](spark, options.folder).write.parquet(options.output)


def _print_json(**fields: object) -> None:
    print(json.dumps(fields))


COMMANDS = {
    run: (*DATASET_OPTIONS, "--output", *WINDOW_OPTIONS, *STORE_OPTIONS, "--strict"),
    page: (
        *DATASET_OPTIONS,
        "--output",
        *SELECTION_OPTIONS,
        "--events",
        *SOURCE_OPTIONS,
        *WINDOW_OPTIONS,
    ),
    events: (*DATASET_OPTIONS, "--output"),
    ingest: ("folder", "--output", "--delivery"),
    quarantine: (*DATASET_OPTIONS, "--output", "--delivery"),
    backfill: (*DATASET_OPTIONS, "--output", "--min-samples", "--redo"),
    totals: (*READING_OPTIONS, "--output", "--delivery"),
    train: (*READING_OPTIONS, "--model"),
    predict: (*READING_OPTIONS, "--model", "--output"),
    compact: (*STORE_OPTIONS, "--output"),
    export: (*STORE_OPTIONS, "--output", "--lines"),
    recover: ("folder", *STORE_OPTIONS),
    stream: (
        "job",
        "folder",
        "--output",
        "--centroids",
        "--interval",
        "--min-samples",
        "--since",
    ),
    report: ("query", "folder", "--output"),
}
