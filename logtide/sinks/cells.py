"""A stored table of wide-column cells that puts change bucket by bucket.

Cells are spread over buckets by a hash of their row key.  New puts are merged with
the buckets that they touch, and only those are written again; the files of all
other buckets stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.cells import CELL_KEY, upsert_cells
from logtide.sinks.versioned import append_attempt, attempt_log, read_latest

BUCKETS = 64


def apply_puts(puts: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Applies puts to the cell table under ``root``, which is created if need be.

    A table keeps the number of ``buckets`` that it was created with: pass the same
    one each time, and choose it so that a bucket is some hundred megabytes.
    """
    spark = puts.sparkSession
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int").alias("bucket")
    stored = None
    if attempt_log(spark, root).steps():
        touched = puts.select(bucket).distinct()
        stored = read_latest(spark, root).join(touched, "bucket", "left_semi")
    cells = upsert_cells(puts, stored).select(bucket, "*")
    sorted_cells = cells.repartition("bucket").sortWithinPartitions("bucket", *CELL_KEY)
    append_attempt(sorted_cells, root, ["bucket"])


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """All cells; a filter on ``row_key`` reaches the Parquet scan."""
    return read_latest(spark, root).drop("bucket")
