"""Click counters that are read from compacted totals and the increments written since.

Summing all increments at every read costs more from month to month.  A compaction
sums those written before a point in time, and readers add only newer ones.  It
also keeps the amounts that the totals were made of, because a batch that is
replayed later replaces its old amounts.

Each compaction is a new folder ``<root>/<time in microseconds>/<try>``.  It counts once
Spark has finished its totals, so a job that stops halfway changes nothing, and
readers keep the files that they began with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.counters import counted_increments, counter_totals, requested, totals_since_compaction
from logtide.sinks.levels import finished_folders

KEY = ["counter_table", "row_key"]


class CompactedCounters:
    """Totals of a growing table of increments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _latest(self) -> tuple[int | None, str | None]:
        """Time and folder of the latest finished compaction."""
        found = [path.removesuffix("/totals") for path in finished_folders(self.spark, f"{self.root}/*/*/totals")]
        return max(((int(path.split("/")[-2]), path) for path in found), default=(None, None))

    def compact(self, increments: DataFrame, before: int) -> None:
        """Compacts the increments written before a time in microseconds since 1970.

        Those that an earlier compaction holds are not read again.  No increment with
        an earlier ``written_ts`` may be added to the table afterwards.
        """
        since, folder = self._latest()
        if since is not None and since >= before:
            return
        amounts = counted_increments(_written(increments, since, before))
        if folder:
            amounts = counted_increments(amounts.unionByName(self.spark.read.schema(amounts.schema).parquet(f"{folder}/amounts")))
        path = f"{self.root}/{before}/{uuid.uuid4().hex}"
        _write_sorted(amounts, f"{path}/amounts")
        _write_sorted(counter_totals(self.spark.read.schema(amounts.schema).parquet(f"{path}/amounts")), f"{path}/totals")

    def totals(self, increments: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """``counter_table, row_key, compacted_count, click_count`` of every key, or of those in ``keys``.

        The first count is that of the latest compaction alone.  Filters on the key
        reach the files, which are sorted by it.
        """
        since, folder = self._latest()
        newer = _written(increments, since)
        amounts = counted_increments(increments.limit(0))
        totals = counter_totals(amounts)
        if folder:
            amounts = self.spark.read.schema(amounts.schema).parquet(f"{folder}/amounts")
            totals = self.spark.read.schema(totals.schema).parquet(f"{folder}/totals")
        if keys is not None:
            amounts, totals, newer = (requested(rows, keys) for rows in (amounts, totals, newer))
        return totals_since_compaction(totals, amounts, newer)


def _written(increments: DataFrame, since: int | None, before: int | None = None) -> DataFrame:
    """Increments written in a span of time, open where a side is None."""
    if since is not None:
        increments = increments.where(F.col("written_ts") >= F.timestamp_micros(F.lit(since)))
    return increments if before is None else increments.where(F.col("written_ts") < F.timestamp_micros(F.lit(before)))


def _write_sorted(rows: DataFrame, path: str) -> None:
    rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
