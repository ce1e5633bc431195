"""Bounded samples in hash order, drawn without sending every task's candidates to one place."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_reach(column: str, wanted: int, size: int | Column) -> Column:
    """Whether a row can be among the ``wanted`` first of ``size`` rows by ``xxhash64(column)``.

    Hashes are spread evenly, so the first ``wanted`` lie well inside the lowest
    part that should hold four times as many.  Used before a sort, this bounds
    what is sorted, however many partitions the rows come from.
    """
    place = F.xxhash64(column).cast("double") / 2.0**64 + 0.5
    return place * size <= 4.0 * wanted + 50
