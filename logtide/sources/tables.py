"""Reading the service's Parquet tables.

Tables live as ``<folder>/<name>.parquet``.  Reads are lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))
