"""Shared streaming utilities: file sources, triggers and idempotent micro-batch processing."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from spatewatch.schemas import SchemaSpec, to_ddl, require_columns
from spatewatch.sources.datasets import FILE_STREAM_OPTIONS, read_rows
from spatewatch.workspace import make_temp_path

BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming job. Restarting with the same ``checkpoint`` resumes it.

    With an ``interval`` such as "1 minute", the job runs until stopped. Without one, it processes
    all available data and terminates.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)

    def each_batch(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and a change ID that is stable when a restart replays it."""

        def write_with_change_id(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, f"{query_id}/{batch_id}")

        return (
            self.writer(stream_df)
            .outputMode(output_mode)
            .foreachBatch(write_with_change_id)
            .start()
        )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: SchemaSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, reading each file once.

    Partition discovery is disabled, so every file must contain all columns.
    """
    return (
        _create_stream_reader(spark, schema, files_per_batch)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, path: str, schema: SchemaSpec, batches: int
) -> DataFrame:
    """Replay a stored table as a stream of about ``batches`` micro-batches, for backfills or testing.

    Each micro-batch is a set of files. A table with enough files is read in place. Otherwise it is
    first copied into smaller files, so that each micro-batch has one file per core.
    """
    table = require_columns(read_rows(spark, path), schema, "The table")
    file_count = len(table.inputFiles())
    if file_count < batches:
        path = make_temp_path(spark, "replay")
        rows_per_file = math.ceil(
            table.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        table.select(*schema).write.option("maxRecordsPerFile", rows_per_file).parquet(
            path
        )
        file_count = len(spark.read.schema(to_ddl(schema)).parquet(path).inputFiles())
    return (
        _create_stream_reader(spark, schema, math.ceil(file_count / batches))
        .parquet(path)
        .select(*schema)
    )


def _create_stream_reader(
    spark: SparkSession, schema: SchemaSpec, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
