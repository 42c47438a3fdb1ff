"""Helpers for intermediate results, stored in the cluster's shared directory to survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from spatewatch.schemas import SchemaSpec, to_ddl

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="spatewatch-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute ``frame`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and collect aggregate metrics in the same pass, avoiding a separate job."""
    observation = Observation()
    materialized = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    return materialized, observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: SchemaSpec
) -> DataFrame:
    """Create a DataFrame from a small list of records without starting Python workers."""
    records = from_json(
        lit(json.dumps(rows, default=str)), f"array<struct<{to_ddl(schema)}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(records))
