"""Finds benchmark passages in documents by Wu-Manber multi-pattern search.

Benchmark items are cut into windows of consecutive words.  The search looks at
a block of two words at a time.  A shift table says how far the search may jump
after a block, because no window holds it nearer to its end; most of a text is
jumped over this way.  Where the shift is zero, a window may end in that block: the
hash of the words up to there selects the windows to compare with the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import cut_lineage

#: ASCII letters and digits stay, A-Z lower-cased; other ASCII parts words, other bytes belong to them.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WindowSearch:
    """All windows of ``size`` words in some items, as a shift table and sorted hashes.

    ``items`` has pairs of item id and words.  The words are kept once, as one long
    text.  A window is a hash and its place in that text, so the index takes a few
    bytes for each character of the benchmark.
    """

    def __init__(self, size: int, items: Iterable[tuple[str, list[bytes]]]):
        self.size, self.block = size, min(2, size)
        self.items: list[str] = []
        lines, hashes, starts, owners, blocks, place = [], [], [], [], [], 0
        for number, (item, words) in enumerate(items):
            self.items.append(item)
            lines.append(b" ".join(words) + b" ")
            count = len(words) - size + 1
            begins = np.cumsum([place, *map(len, words[: count - 1])]) + np.arange(count)
            own = _hashes(words, size)
            # a window that an item repeats is kept once
            own, first = np.unique(own, return_index=True)
            hashes.append(own)
            starts.append(begins[first].astype(np.uint32 if place < 2**31 else np.uint64))
            owners.append(np.full(len(own), number, np.uint32))
            blocks.append(_hashes(words, self.block).astype(np.uint32))
            place += len(lines[-1])
        self.text = b"".join(lines)
        slots = 4 * sum(map(len, blocks))
        self.mask = (1 << slots.bit_length()) - 1
        self.far = min(size - self.block + 1, 255)
        shifts = np.full(self.mask + 1, self.far, np.uint8)
        for own in blocks:
            # only the first blocks of an item never end a window
            ahead = np.clip(size - self.block - np.arange(len(own)), 0, self.far).astype(np.uint8)
            np.minimum.at(shifts, own & self.mask, ahead)
        self.shifts = shifts.tobytes()
        del blocks, shifts, lines
        self.hashes, self.starts, self.owners = np.concatenate(hashes), np.concatenate(starts), np.concatenate(owners)
        del hashes, starts, owners
        order = np.argsort(self.hashes)
        for name in ("hashes", "starts", "owners"):
            setattr(self, name, getattr(self, name)[order])

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Start and items of every place where a window occurs, in order."""
        size, shifts, mask = self.size, self.shifts, self.mask
        blocks = list(zip(words, words[1:])) if self.block == 2 else [(w,) for w in words]
        at, last, possible = size - self.block, len(blocks), []
        while at < last:
            shift = shifts[hash(blocks[at]) & mask]
            if shift:
                at += shift
            else:
                at += 1
                possible.append(at + self.block - 1 - size)
        if not possible:
            return
        keys = np.array([hash(tuple(words[s : s + size])) for s in possible], np.int64)
        low, high = np.searchsorted(self.hashes, keys), np.searchsorted(self.hashes, keys, "right")
        for i in np.flatnonzero(low < high).tolist():
            window = b" ".join(words[possible[i] : possible[i] + size]) + b" "
            same = slice(low[i], high[i])
            owners = [self.items[n] for n, s in zip(self.owners[same].tolist(), self.starts[same].tolist()) if self.text.startswith(window, s)]
            if owners:
                yield possible[i], owners


def _hashes(words: list[bytes], size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    runs = zip(*(islice(words, i, None) for i in range(size)))
    return np.fromiter(map(hash, runs), np.int64, len(words) - size + 1)


class BenchmarkIndex:
    """Benchmark items as pairs of id and text, with searches that each worker builds once."""

    def __init__(self, items: list[tuple[str, str]], window_words: int):
        self.items, self.window_words = items, window_words

    @cached_property
    def searches(self) -> list[WindowSearch]:
        """One search per window length."""
        sizes = [min(self.window_words, len(words_of(text))) for _, text in self.items]
        return [
            WindowSearch(size, ((item, words_of(text)) for own, (item, text) in zip(sizes, self.items) if own == size))
            for size in sorted(set(sizes) - {0})
        ]


def search_text(words: list[bytes], searches: list[WindowSearch]) -> tuple[list[list[int]], set[str]]:
    """Merged word ranges inside occurrences, and the items found."""
    spans, found = [], set()
    for search in searches:
        for start, items in search.occurrences(words):
            spans.append((start, start + search.size))
            found.update(items)
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged, found


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, pass_chars: int = 50_000_000
) -> DataFrame:
    """How much of every document occurs in the benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id, n_words, n_hit,
    n_items, items_sha256, contaminated`` for each input row: words, words
    inside any occurrence, items with an occurrence, the digest of their ids
    (sorted as text, comma-joined), and whether any word is hit.  An item with
    fewer than ``window_words`` words is one window.  Null and wordless texts
    have no words and match nothing.  Items with a null id count as id ``""``.

    Tasks get the benchmark whole while it has at most ``pass_chars``
    characters.  A larger one is searched in passes of about that size, and the
    findings of each document are then united.
    """
    parts, passes = _benchmark_parts(benchmark, pass_chars)
    rows = docs.select("doc_id", F.col("text").cast("string"))
    if passes > 1:
        # a stored row number names the rows in every pass
        rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
    else:
        rows = rows.withColumn("row", F.lit(0).cast("long"))
    found = None
    for pairs in parts:
        own = _search_rows(rows, pairs, window_words)
        found = own if found is None else found.union(own)
    if passes > 1:
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        )
    covered = F.expr(
        "aggregate(array_sort(spans), named_struct('upto', 0L, 'n', 0L), (a, s) -> named_struct("
        "'upto', greatest(a.upto, s.end), 'n', a.n + greatest(0L, s.end - greatest(a.upto, s.start))), a -> a.n)"
    )
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, pass_chars: int = 50_000_000
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, all columns unchanged."""
    parts, passes = _benchmark_parts(benchmark, pass_chars)
    for pairs in parts:
        docs = _drop_hit(docs, pairs, window_words)
        docs = cut_lineage(docs) if passes > 1 else docs
    return docs


def _benchmark_parts(benchmark: DataFrame, pass_chars: int) -> tuple[Iterator[list[tuple[str, str]]], int]:
    """Lists of item id and text with about ``pass_chars`` characters each, and their number."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    items = items.where("text is not null")
    volume = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-volume // pass_chars) or 1
    turn = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    return ([(r.item_id, r.text) for r in items.where(turn == i).toLocalIterator()] for i in range(passes)), passes


def _drop_hit(docs: DataFrame, pairs: list[tuple[str, str]], window_words: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(pairs, window_words))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = shared.value.searches
        for batch in batches:
            words = (words_of(text.as_py()) for text in batch.column("text"))
            clean = [not any(True for s in searches for _ in s.occurrences(own)) for own in words]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def _search_rows(rows: DataFrame, pairs: list[tuple[str, str]], window_words: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(BenchmarkIndex(pairs, window_words))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = shared.value.searches
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                ranges, found = search_text(words, searches)
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in ranges])
                items.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id"),
                    pa.array(np.array(counts, dtype=np.int64)),
                    pa.array(spans, pa.list_(span)),
                    pa.array(items, pa.list_(pa.string())),
                ],
                ["row", "doc_id", "n_words", "spans", "items"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    return rows.mapInArrow(searched, schema)
