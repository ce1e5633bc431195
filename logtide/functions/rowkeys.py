"""Counter row keys: ``day_courseId`` and ``day_host_courseId``.

A host may itself contain ``_``, so a key is taken apart at its first and
last ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.functions.logfields import strict_int


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_key(*parts: Column | str) -> Column:
    """Join key parts with ``_``; integers are written in plain decimal.

    Callers reject null parts first: ``concat_ws`` would skip them.
    """
    return F.concat_ws("_", *[_col(p).cast("string") for p in parts])


def row_key_day(key: Column | str) -> Column:
    """Text before the first ``_`` (the whole key when there is none)."""
    return F.substring_index(_col(key), "_", 1)


def row_key_course_id(key: Column | str) -> Column:
    """Text after the last ``_`` as INT, null unless it is a plain integer."""
    return strict_int(F.substring_index(_col(key), "_", -1))


def row_key_host(key: Column | str) -> Column:
    """Text between the first and the last ``_`` (may contain ``_``).

    Empty when the key has fewer than two ``_``.
    """
    c = _col(key)
    first = F.instr(c, "_")
    last = F.length(c) - F.instr(F.reverse(c), "_") + 1
    return F.when(first == 0, "").otherwise(F.substring(c, first + 1, F.greatest(last - first - 1, F.lit(0))))
