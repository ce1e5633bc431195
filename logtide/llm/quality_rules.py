"""Quality rules for texts, among them how often a host repeats its lines.

Menus, notices and other boilerplate are lines that many documents of a host
share.  Such lines are found by counting documents per host and line, and a
document that consists mostly of them is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import cut_lineage

SPACE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs more than once.

    Windows are compared by 64-bit hashes.  They are sorted, so that equal ones
    meet, and a long text costs little more per word than a short one.
    """

    def windows(w: Column) -> Column:
        mark = lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("place"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), mark))

    def again(marks: Column) -> Column:
        same = lambda x, i: x["hash"].eqNullSafe(F.get(marks, i - 1)["hash"]) | x["hash"].eqNullSafe(F.get(marks, i + 1)["hash"])
        return F.sort_array(F.transform(F.filter(marks, same), lambda x: x["place"]))

    def covered(places: Column) -> Column:
        # a window adds the words that the one before it does not hold
        fresh = lambda place, i: F.least(F.lit(3), place - F.coalesce(F.get(places, i - 1), F.lit(-3)))
        return F.aggregate(F.transform(places, fresh), F.lit(0).cast("long"), lambda total, n: total + n)

    found = given(given(given(words, windows), again), covered)
    return F.when(F.size(words) >= 3, found).otherwise(0).cast("long")


def line_marks(host: Column, lines: Column) -> Column:
    """Per line a hash of it and its host, and its number of words; case and spacing don't matter."""

    def mark(words: Column) -> Column:
        return F.struct(F.xxhash64(host, F.lower(F.array_join(words, " "))).alias("line"), F.size(words).cast("long").alias("words"))

    return F.transform(lines, lambda line: given(words_of(line), mark))


def quality_measures(documents: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, measures of its text and ``lines``, one row per row of ``documents``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(
        "doc_id",
        F.col(host).alias("host"),
        text.alias("text"),
        words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        line_marks(F.col("host"), F.col("lines")).alias("lines"),
    )


def judge_quality(
    documents: DataFrame,
    host: str = "source",
    max_documents: int = 100,
    min_left: float = 0.5,
    min_words: int = 50,
    max_repeated: float = 0.5,
) -> DataFrame:
    """Measures and verdict of every row of ``documents``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_boilerplate_words``.  A text fails the base rules if it has
    fewer than ``min_words`` words, or more than ``max_repeated`` of them in repeated
    windows of three.  A line that over ``max_documents`` documents of its host hold
    is boilerplate, and a document is kept if at least ``min_left`` of its words
    are left without such lines.  Null texts count as empty, null hosts as one
    host, and repeated rows as different documents.  Other columns are ignored.
    """
    measured = cut_lineage(quality_measures(documents, host).withColumn("row", F.monotonically_increasing_id()))
    held = measured.select(F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    common = held.groupBy("line").count().where(F.col("count") > max_documents).select("line")
    lines = measured.select("row", F.inline("lines"))
    removed = lines.join(common, "line", "left_semi").groupBy("row").agg(F.sum("words").alias("removed"))
    boilerplate = F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return measured.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("n_words") - boilerplate >= min_left * F.col("n_words"))).alias("kept"),
        boilerplate.alias("n_boilerplate_words"),
    )
