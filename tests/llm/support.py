"""Test helpers: small corpus DataFrames and independent reference implementations."""

import zlib

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.llm import made_up


def create_documents_df(spark, texts):
    """Create a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return spark.createDataFrame(
        made_up.table(enumerate(texts), made_up.DOCUMENT_SCHEMA).select(
            ["doc_id", "text"]
        )
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("mine").alias(name) for name in made_up.CONFLICTING_COLUMN_NAMES)
    )


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def compute_hash_bucket(identifier, num_buckets):
    return (
        None
        if identifier is None
        else zlib.crc32(str(identifier).encode()) % num_buckets
    )


def run_reference_sql(statement, data_dir, **extra_tables):
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in made_up.SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(statement).to_arrow_table()


def find_connected_components(num_nodes, edges):
    """Label each node in ``range(num_nodes)`` with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
