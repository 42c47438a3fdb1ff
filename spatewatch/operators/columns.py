"""Column helpers for aliasing and avoiding repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add the columns in order, evaluating each exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a field
    would be parsed again for every predicate on it. Wrapping it in a generator prevents this.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df
