"""Wide-column cells: the latest version of each cell wins.

A cell is ``(row_key, family, qualifier)`` compared exactly.  Applying puts is
an aggregate keeping the put with the highest ``(version, put_id)``; it is
associative, so new puts can be applied to a stored cell table by a union and
the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.rowkeys import row_key_course_id, row_key_day, row_key_host
from logtide.operators.counters import COURSE_TABLE, REFERRER_TABLE

CELL_KEY = ["row_key", "family", "qualifier"]


def upsert_cells(puts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per cell with the value, version and put_id of its winning put.

    Ties in version go to the higher put_id.  Empty values are values, not
    deletions.  ``existing`` is an earlier result to apply the puts onto.
    """
    cols = [*CELL_KEY, "value", "version", "put_id"]
    source = puts.select(*cols)
    if existing is not None:
        source = existing.select(*cols).unionByName(source)
    winner = F.max(F.struct("version", "put_id", "value")).alias("w")
    return source.groupBy(*CELL_KEY).agg(winner).select(
        *CELL_KEY, "w.value", "w.version", "w.put_id"
    )


def counts_in_cells(cells: DataFrame) -> DataFrame:
    """The click counts among ``cells`` as counter rows, each with an ``outcome``.

    Cells of the column ``info:click_count`` are ``imported`` unless their key
    (``bad_key``) or value (``bad_value``) is no counter's; the counter's columns are
    null then.
    """
    key = F.col("row_key")
    course_id, day, count = row_key_course_id(key), row_key_day(key), F.col("value").try_cast("bigint")
    good_key = key.contains("_") & day.rlike(r"\A[0-9]{8}\z") & course_id.isNotNull()
    good_value = F.col("value").rlike(r"\A[0-9]+\z") & count.isNotNull()
    outcome = F.when(~good_key, "bad_key").when(F.coalesce(good_value, F.lit(False)), "imported").otherwise("bad_value")
    by_referrer = key.rlike("_[^_]*_")
    rows = cells.where("family = 'info' and qualifier = 'click_count'").withColumn("outcome", outcome)
    found = lambda value: F.when(F.col("outcome") == "imported", value)
    return rows.select(
        "row_key", "value", "outcome",
        found(F.when(by_referrer, REFERRER_TABLE).otherwise(COURSE_TABLE)).alias("counter_table"),
        found(day).alias("day"),
        found(F.when(by_referrer, row_key_host(key))).alias("host"),
        found(course_id).alias("course_id"),
        found(count).alias("click_count"),
    )
