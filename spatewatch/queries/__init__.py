"""Predefined jobs and reports, each taking a SparkSession and a directory of Parquet tables.

They apply the standard report settings and delegate to the rest of the library.
Any output is written to a new directory under ``spark.checkpoint.dir``.
"""
