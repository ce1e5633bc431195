"""Cells are merged into the buckets that puts touch, and into no others."""

from __future__ import annotations

import os

from logtide.operators.cells import upsert_cells
from logtide.sinks.cells import apply_puts, read_cells

PUTS = "put_id long, row_key string, family string, qualifier string, value string, version long"


def test_puts_rewrite_only_their_buckets(spark, scratch_dir):
    first = [(i, f"2024030{i % 9}_{i}", "info", "click_count", str(i), 10) for i in range(40)]
    second = [(100, first[3][1], "info", "click_count", "new", 11), (101, first[3][1], "info", "name", "x", 1), (102, first[5][1], "info", "click_count", "old", 9)]
    apply_puts(spark.createDataFrame(first, PUTS), scratch_dir, 8)
    apply_puts(spark.createDataFrame(second[:2], PUTS), scratch_dir, 8)
    attempts = [a for a in os.listdir(scratch_dir) if a.startswith("attempt=")]
    assert sorted(len([b for b in os.listdir(f"{scratch_dir}/{a}") if b.startswith("bucket=")]) for a in attempts) == [1, 8]
    apply_puts(spark.createDataFrame(second[2:], PUTS), scratch_dir, 8)
    want = upsert_cells(spark.createDataFrame(first + second, PUTS))
    assert sorted(map(tuple, read_cells(spark, scratch_dir).collect())) == sorted(map(tuple, want.collect()))
