"""Tables kept in levels, and the offset ranges and attempts stored in them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logtide.sinks.levels import LevelledTable, finished_folders
from logtide.sinks.versioned import append_attempt, attempt_log, read_latest
from logtide.streaming.positions import BLOCK, joined_ranges, offset_ranges, once_per_position, touched_blocks


def summed(rows):
    return rows.groupBy("word").agg(F.sum("total").alias("total"))


def test_steps_are_merged_and_any_earlier_state_can_be_read(spark, scratch_dir):
    table = LevelledTable(spark, scratch_dir, summed, fan=2)
    assert table.steps() == 0 and table.read() is None
    for step in range(11):
        table.append(spark.createDataFrame([("a", 1), (f"w{step}", step)], "word string, total long"))
        assert table.steps() == step + 1
    assert len(table.folders()) <= 2 * 4
    for steps in (1, 2, 5, 8, 11):
        found = {r.word: r.total for r in table.read(steps).collect()}
        assert found == {"a": steps} | {f"w{i}": i for i in range(steps)}
    # a repeated step changes nothing
    table.append(spark.createDataFrame([("a", 100)], "word string, total long"), 10)
    assert table.steps() == 11 and table.read().where("word = 'a'").first().total == 11


def test_unfinished_steps_do_not_count(spark, scratch_dir):
    table = LevelledTable(spark, scratch_dir, summed, fan=2)
    rows = spark.createDataFrame([("a", 1)], "word string, total long")
    for _ in range(3):
        table.append(rows)
    # what a job leaves that stopped while it wrote a step
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/0/1/1/torn")
    assert table.steps() == 3 and table.read().first().total == 3
    table.append(rows)
    assert table.steps() == 4 and table.read().first().total == 4


def test_attempts_are_found_without_scanning_the_output(spark, scratch_dir):
    rows = spark.createDataFrame([(1,)], "n long")
    for batch in range(20):
        append_attempt(rows, scratch_dir, {"batch": batch})
    append_attempt(rows.where("false"), scratch_dir, {"batch": 3})
    log = attempt_log(spark, scratch_dir)
    assert log.steps() == 21 and len(log.folders()) == 5 + 1
    assert {r.batch for r in read_latest(spark, scratch_dir).collect()} == set(range(20)) - {3}
    assert len(finished_folders(spark, f"{scratch_dir}/_attempts/0/1/*/*")) == 5


def test_outputs_without_rows_can_be_read(spark, scratch_dir):
    append_attempt(spark.createDataFrame([], "day string, n long"), scratch_dir, {"batch": 0})
    found = read_latest(spark, scratch_dir)
    assert found.columns == ["day", "n", "batch"] and found.count() == 0


def test_positions_count_once_and_leave_ranges(spark, scratch_dir):
    schema, position = "topic string, part int, place long", ["topic", "part", "place"]
    out = []
    write = once_per_position(lambda fresh, number: out.append(sorted(tuple(r) for r in fresh.collect())), scratch_dir, position)
    far = 2**16
    batches = [
        [("t", 0, i) for i in (5, 6, 7, 7, far - 1, far)],
        [("t", 0, i) for i in (7, 8, 3, far, far + 1)] + [("t", 1, 5), ("u", 0, 5)],
        [("t", 0, 4), ("t", 0, 4), ("t", 0, 6)],
        [],
    ]
    for number, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), number)
    assert out == [
        [("t", 0, i) for i in (5, 6, 7, far - 1, far)],
        [("t", 0, 3), ("t", 0, 8), ("t", 0, far + 1), ("t", 1, 5), ("u", 0, 5)],
        [("t", 0, 4)],
        [],
    ]
    # a replay sees what was known before its first run
    write(spark.createDataFrame(batches[1], schema), 1)
    assert out[-1] == out[1]
    ranges = {tuple(r) for r in LevelledTable(spark, scratch_dir, joined_ranges).read().collect()}
    assert ranges == {("t", 0, 3, 8), ("t", 0, far - 1, far + 1), ("t", 1, 5, 5), ("u", 0, 5, 5)}


@pytest.mark.parametrize("records", [1000, 4000])
def test_ranges_grow_with_gaps_only(spark, scratch_dir, records):
    write = once_per_position(lambda fresh, number: fresh.count(), scratch_dir, ["topic", "part", "place"])
    for number in range(2):
        own = spark.range(number * records, (number + 1) * records).where("id <> 500")
        write(own.select(F.lit("t").alias("topic"), F.lit(0).alias("part"), F.col("id").alias("place")), number)
    assert LevelledTable(spark, scratch_dir, joined_ranges).read().count() == 2
    assert os.listdir(scratch_dir) == ["0"]


def test_a_batch_is_read_once_and_its_records_stay_where_they_are(spark, scratch_dir):
    plans, read = [], spark.sparkContext.accumulator(0)

    def write_fresh(fresh, number):
        fresh.collect()
        plans.append(fresh._jdf.queryExecution().executedPlan().toString())

    def counted(row):
        read.add(1)
        return row

    write = once_per_position(write_fresh, scratch_dir, ["topic", "part", "place"])
    for number in range(2):
        rows = spark.sparkContext.parallelize([("t", 0, number * 90 + i) for i in range(100)], 2).map(counted)
        write(spark.createDataFrame(rows, "topic string, part int, place long"), number)
        assert read.value == 100 * (number + 1)
    assert "BroadcastHashJoin" in plans[1] and "SortMergeJoin" not in plans[1]


def test_records_without_a_whole_position_are_handed_on_once_per_batch(spark, scratch_dir):
    out = []
    write = once_per_position(
        lambda fresh, number: out.append(sorted((tuple(r) for r in fresh.collect()), key=str)), scratch_dir, ["topic", "part", "place"]
    )
    rows = [("t", 0, None, "a"), ("t", 0, None, "a"), (None, 0, 1, None), ("t", None, 2, "b"), ("t", 0, 1, None), ("t", 0, 1, None)]
    for number in range(3):
        write(spark.createDataFrame(rows, "topic string, part int, place long, value string"), number)
    partial = [("t", 0, None, "a"), ("t", None, 2, "b"), (None, 0, 1, None)]
    assert out == [sorted([*partial, ("t", 0, 1, None)], key=str), partial, partial]


@pytest.mark.parametrize(
    "missing,expected",
    [
        ([], {(2, BLOCK - 1), (BLOCK, 2 * BLOCK - 1), (2 * BLOCK, 2 * BLOCK + 4)}),
        ([3, 4, 2 * BLOCK], {(2, 2), (5, BLOCK - 1), (BLOCK, 2 * BLOCK - 1), (2 * BLOCK + 1, 2 * BLOCK + 4)}),
    ],
)
def test_only_blocks_with_gaps_are_put_in_order(spark, missing, expected):
    kept = spark.range(2, 2 * BLOCK + 5).where(~F.col("id").isin(missing))
    rows = kept.select(F.lit("t").alias("topic"), F.col("id").alias("place")).persist()
    blocks = touched_blocks(rows, ["topic"], "place").persist()
    assert blocks.count() == 3
    ranges = offset_ranges(rows, blocks, ["topic"], "place").select("first", "last")
    assert {tuple(r) for r in ranges.collect()} == expected
    final_plan = ranges._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
    assert ("Window" in final_plan) == bool(missing)
    blocks.unpersist()
    rows.unpersist()
