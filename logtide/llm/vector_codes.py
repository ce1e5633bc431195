"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are refined in rounds over all vectors, in whole numbers, so that any
cluster gives the same codes.  The nearest entry is searched with fixed pivots:
the distance from each part to a few pivots is computed once, and together with
the distance from pivot to entry it bounds how near an entry can be.  Entries
are tried in order of that bound until no other can win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import cut_lineage

#: Largest absolute component after scaling; distances of vectors of some thousand components then fit 64 bits.
LARGEST = 2**25
#: Rows worked on at a time.
SLICE = 2048


def whole_parts(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """Vectors as ``rows x parts x width`` whole numbers, short ones padded with zeros."""
    rows = np.zeros((len(vectors), parts * width), np.int64)
    for row, vector in zip(rows, vectors.to_numpy(zero_copy_only=False)):
        row[: len(vector)] = np.clip(np.floor(np.asarray(vector, float) * scale), -LARGEST, LARGEST)
    return rows.reshape(len(rows), parts, width)


def distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Distance of each row of ``one`` from each row of ``other``."""
    return np.sqrt(((one[:, None, :] - other[None, :, :]) ** 2).sum(2).astype(float))


def far_apart(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` entries, each as far as possible from those chosen before it."""
    chosen = [0]
    near = distances(entries, entries[:1])[:, 0]
    while len(chosen) < count and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen + [0] * (count - len(chosen))]


def nearest(part: np.ndarray, reach: np.ndarray, entries: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each row of ``part``; the first of equals wins.

    ``reach`` holds the rows' distances from the pivots, and ``spans`` the entries' ones.
    """
    gap = np.abs(reach[:, :, None] - spans.T[None])
    # distances are rounded, so bounds give way a little
    bound = np.maximum(gap - 1e-6 * (reach[:, :, None] + spans.T[None]), 0).max(1) ** 2
    order = np.argsort(bound, axis=1, kind="stable")
    best, code = np.full(len(part), np.iinfo(np.int64).max), np.zeros(len(part), np.int64)
    open_rows = np.arange(len(part))
    for turn in range(len(entries)):
        entry = order[open_rows, turn]
        can_win = bound[open_rows, entry] <= best[open_rows]
        open_rows, entry = open_rows[can_win], entry[can_win]
        if not len(open_rows):
            break
        apart = ((part[open_rows] - entries[entry]) ** 2).sum(1)
        wins = (apart < best[open_rows]) | ((apart == best[open_rows]) & (entry < code[open_rows]))
        best[open_rows[wins]], code[open_rows[wins]] = apart[wins], entry[wins]
    return code, best


@dataclass
class Codebooks:
    """Entries and pivots per part position."""

    entries: np.ndarray
    pivots: np.ndarray

    def codes(self, rows: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry index per row and part, and the squared distances."""
        found = [
            nearest(rows[:, p], reach[:, p], own, distances(own, pivots))
            for p, (own, pivots) in enumerate(zip(self.entries, self.pivots))
        ]
        return np.stack([c for c, _ in found], 1), np.stack([d for _, d in found], 1)

    def digest(self) -> str:
        """SHA-256 over all entries' components as decimal text."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def refined(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    parts, size, width = books.entries.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, size, width + 1), np.int64)
        for own, reach, _ in prepared_rows(batches, books):
            codes, _ = books.codes(own, reach)
            full = np.concatenate([own, np.ones((len(own), parts, 1), np.int64)], 2)
            np.add.at(totals, (np.arange(parts)[None], codes), full)
        used = np.flatnonzero(totals[:, :, -1])
        sums = totals.reshape(-1, width + 1)[used]
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums.T)], ["entry", *(f"s{i}" for i in range(width + 1))])

    names = [f"s{i}" for i in range(width + 1)]
    partial = rows.select("parts", "reach").mapInArrow(summed, ", ".join(f"{n} long" for n in ["entry", *names]))
    entries = books.entries.copy().reshape(-1, width)
    # one row per codebook entry
    for row in partial.groupBy("entry").agg(*(F.sum(n).alias(n) for n in names)).collect():
        entries[row.entry] = [s // row[-1] for s in row[1:-1]]
    return Codebooks(entries.reshape(parts, size, width), books.pivots)


def prepared_rows(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Parts, distances from the pivots and the batch that holds them, some rows at a time."""
    parts, _, width = books.entries.shape
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            own = batch.slice(start, SLICE)
            rows = own.column("parts").flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
            reach = own.column("reach").flatten().to_numpy().astype(float).reshape(len(rows), parts, -1)
            yield rows, reach, own


def encode_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, pivots: int = 4
) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all vectors, and the codebooks (None if there are no vectors).

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored.  Rows
    whose vector is null or holds null or non-finite components are left out.
    Components are multiplied by ``scale`` and rounded down, and cut off at
    LARGEST.  Vectors are cut into ``parts`` equal parts, after zeros were added to
    shorter ones.  Codebooks start with the ``entries`` smallest vec_ids (of equal
    ones, the smaller vectors) and are refined in ``rounds``.  Returns ``vec_id,
    label, codes array<int>, error`` with the squared distance from the entries.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    given = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    good = given.where(F.col("vector").isNotNull() & finite)
    first = good.orderBy("vec_id", "vector").limit(entries).collect()
    label = good.schema["label"].dataType.simpleString()
    kinds = f"vec_id long, label {label}, codes array<int>, error long"
    if not first:
        return vectors.sparkSession.createDataFrame([], kinds), None
    width = max(1, -(-good.agg(F.max(F.size("vector"))).first()[0] // parts))
    start = whole_parts(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts, width, scale).swapaxes(0, 1)
    books = Codebooks(start, np.stack([far_apart(own, pivots) for own in start]))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                own = batch.slice(at, SLICE)
                rows = whole_parts(own.column("vector"), parts, width, scale)
                reach = np.stack([distances(rows[:, p], books.pivots[p]) for p in range(parts)], 1)
                kept = [pa.array(list(a.reshape(len(rows), -1).astype(t))) for a, t in ((rows, np.int32), (reach, np.float32))]
                yield pa.RecordBatch.from_arrays([own.column("vec_id"), own.column("label"), *kept], ["vec_id", "label", "parts", "reach"])

    narrow = good.select(F.col("vec_id").cast("long"), "label", "vector")
    rows = cut_lineage(narrow.mapInArrow(measured, f"vec_id long, label {label}, parts array<int>, reach array<float>"))
    for _ in range(rounds):
        books = refined(rows, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, reach, batch in prepared_rows(batches, books):
            codes, errors = books.codes(own, reach)
            found = [pa.array(list(codes.astype(np.int32))), pa.array(errors.sum(1))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *found], ["vec_id", "label", "codes", "error"])

    return rows.mapInArrow(coded, kinds), books
