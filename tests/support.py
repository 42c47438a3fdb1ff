"""Test helpers for building small DataFrames and comparing results with reference implementations."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql.functions import expr

from spatewatch.operators.history import from_stored_records
from spatewatch.queries.statements import render_statement
from spatewatch.schemas import (
    OBSERVATION_SCHEMA,
    STORED_RISK_SCHEMA,
    TEXT_FILE_SCHEMA,
    to_ddl,
)
from tests import made_up


def create_df(spark, rows, schema):
    return spark.createDataFrame(
        made_up.create_arrow_table(rows, schema), to_ddl(schema)
    )


def observations(spark, rows):
    return create_df(spark, made_up.add_ingestion_metadata(rows), OBSERVATION_SCHEMA)


def records(spark, rows):
    return from_stored_records(create_df(spark, rows, STORED_RISK_SCHEMA))


def create_text_files_df(spark, contents):
    return create_df(spark, made_up.make_file_rows(contents), TEXT_FILE_SCHEMA)


def collect_rows(df):
    """Collect a DataFrame as a list of dictionaries, with timezone-aware timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df, key_col, value_col=None):
    """Map each key to its row, or to its ``value_col`` value if given. Keys must be unique."""
    rows = collect_rows(df)
    by_key = {
        row[key_col]: row if value_col is None else row[value_col] for row in rows
    }
    assert len(by_key) == len(rows), f"{key_col} is not unique"
    return by_key


def nullify_incomplete_points(df):
    """Set both coordinates to null if either is null, since GeoJSON and databases cannot store partial points."""
    return df.withColumns(
        {axis: expr(f"if(lon + lat IS NULL, NULL, {axis})") for axis in ("lon", "lat")}
    )


def to_utm(lon, lat, srid):
    """Project a point to UTM using the Snyder (1987) series, independently of the library's implementation."""
    e2, phi = 0.00669437999014, math.radians(lat)
    midpoints = (np.arange(10_000) + 0.5) / 10_000 * phi
    arc = phi * float(np.mean((1 - e2) / (1 - e2 * np.sin(midpoints) ** 2) ** 1.5))
    nu = (1 - e2 * math.sin(phi) ** 2) ** -0.5
    t = math.tan(phi) ** 2
    c = e2 / (1 - e2) * math.cos(phi) ** 2
    a = math.radians(lon - (srid % 100 * 6 - 183)) * math.cos(phi)
    east = nu * (a + (1 - t + c) * a**3 / 6 + (5 - 18 * t + t**2) * a**5 / 120)
    north = arc + nu * math.tan(phi) * (
        a**2 / 2 + (5 - t + 9 * c) * a**4 / 24 + (61 - 58 * t) * a**6 / 720
    )
    return (
        500_000 + 0.9996 * 6378137 * east,
        (srid > 32700) * 1e7 + 0.9996 * 6378137 * north,
    )


def run_reference_sql(query_name, data_dir):
    """Run the named SQL statement in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in made_up.SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(render_statement(query_name)).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same rows in any order, within floating-point tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{dict(zip(actual.column_names, actual_row))} is not {expected_row}"


def _get_sorted_rows(table):
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return exact_values, [
            (value is None, round(value or 0.0, 6))
            for value in row
            if isinstance(value, float | None)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(got) is type(wanted) and got == wanted
