"""Append-only outputs where a later attempt supersedes an earlier one.

A micro-batch that is replayed, or a backfill that is run again, writes its
rows once more under a new ``attempt=<id>`` partition instead of deleting what
an earlier attempt wrote.  Once all files of an attempt are in place, it is
entered in a log inside the output folder, together with the keys (a batch id,
the days of a backfill) that it holds.  Readers keep, for every key, only the rows
of the attempt that was entered last.  So a half-written attempt stays invisible,
clocks play no part, and the result is the same however often a batch or a run
is repeated.

The log is kept in levels (see :mod:`logtide.sinks.levels`), so neither writing
nor reading it slows down with the number of attempts.  One job at a time may
write to an output folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sinks.levels import LevelledTable

ATTEMPT = "attempt"


def _latest(entries: DataFrame) -> DataFrame:
    keys = [c for c in entries.columns if c not in ("number", ATTEMPT)]
    last = entries.groupBy(*keys).agg(F.max(F.struct("number", ATTEMPT)).alias("last"))
    return last.select(*keys, "last.*")


def attempt_log(spark: SparkSession, root: str) -> LevelledTable:
    """The finished attempts of ``root`` with their keys and ``number``; scans of ``root`` skip the folder."""
    return LevelledTable(spark, f"{root.rstrip('/')}/_attempts", _latest)


def append_attempt(df: DataFrame, root: str, keys: dict[str, object] | list[str], partition_by: list[str] = ()) -> str:
    """Append ``df`` under ``root`` as a new attempt for its keys, and return the attempt's id.

    ``keys`` gives one key with its values, which become columns (the batch that
    ``df`` holds, even if it has no rows), or names the columns of ``df`` whose
    values are replaced.  Rows are partitioned by attempt, keys and ``partition_by``.
    """
    spark = df.sparkSession
    # the letter keeps partition discovery from reading the id as a number
    tag = f"a{uuid.uuid4().hex}"
    fixed = {k: F.lit(v) for k, v in keys.items()} if isinstance(keys, dict) else {}
    rows = df.withColumns({**fixed, ATTEMPT: F.lit(tag)})
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(f"{root}/_schema")
    rows.write.mode("append").partitionBy(ATTEMPT, *keys, *partition_by).parquet(root)
    held = spark.range(1).select(*(v.alias(k) for k, v in fixed.items())) if fixed else _written(spark, root).where(F.col(ATTEMPT) == tag).select(*keys).distinct()
    log = attempt_log(spark, root)
    number = log.steps()
    log.append(held.select("*", F.lit(number).alias("number"), F.lit(tag).alias(ATTEMPT)).coalesce(1), number)
    return tag


def _written(spark: SparkSession, root: str) -> DataFrame:
    """Everything under ``root`` with the column types of its first attempt."""
    return spark.read.schema(spark.read.parquet(f"{root}/_schema").schema).parquet(root)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the last finished attempt of every key, without the attempt column.

    Works as well if no attempt had any rows.
    """
    written = _written(spark, root)
    latest = attempt_log(spark, root).read()
    if latest is None:
        return written.limit(0).drop(ATTEMPT)
    latest = latest.drop("number")
    kept = written.join(latest, latest.columns, "left_semi")
    return kept.select([c for c in written.columns if c != ATTEMPT])
