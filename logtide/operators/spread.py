"""Dealing rows to tasks, so that a task's memory does not grow with the table."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame


def spread_rows(df: DataFrame, keys: list[str], task_rows: int) -> DataFrame:
    """Rows dealt by ``keys`` to as many tasks as it takes for about ``task_rows`` each.

    A grouping that includes the keys needs no further shuffle.  Rows are counted
    first, which for a whole Parquet table reads no more than its footers.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / task_rows))
    return df.repartition(tasks, *keys)
