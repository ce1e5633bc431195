"""Near-duplicate texts by SimHash fingerprints, matched through vantage-point trees.

A text becomes one 64-bit fingerprint.  Texts link when their fingerprints
differ in few bits, and linked texts form groups.  To find all close pairs
without comparing everything, the fingerprints are split again and again by
their distance to a vantage point.  By the triangle inequality, two
fingerprints within ``max_bits`` of each other can fall on different sides only
if the inner one lies within ``max_bits`` of the border, so the inner border
strip is copied to the outer side and no pair is lost.  The upper levels of the
tree deal the fingerprints out to Spark groups, and the same split goes on
inside each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import connected_components, cut_lineage, local_roots
from logtide.llm.samples import in_reach

HASH_SEED = 42
#: Fingerprints compared directly, without a further split.
BRUTE_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number.

    Words are runs without ASCII white space, with A-Z lower-cased.  A bit is
    set if over half of the shingle hashes have it.  A text with fewer words
    than a shingle counts as one shingle, and one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, HASH_SEED)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    digest = xxhash.xxh64_intdigest
    ends = (starts[shingle_words:] - 1).tolist()
    hashes = np.array(
        [digest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends)], dtype=">u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for block in range(0, len(hashes), 65536):
        part = hashes[block : block + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def text_key(docs: DataFrame) -> Column:
    """A hash that tells apart different texts with one doc_id."""
    return F.xxhash64(docs["text"].cast("string"))


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fp``, the fingerprint as a signed long, for each row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            signed = np.array(prints, dtype=np.uint64).view(np.int64)
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(signed)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "fp"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_key(docs).alias("text_key"))
    return narrow.mapInArrow(hashed, "doc_id long, text_key long, fp long")


def split(prints: np.ndarray, vantage: int, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the inner side, and of the outer side with the inner border strip."""
    distance = np.bitwise_count(prints ^ np.uint64(vantage)).astype(np.int64)
    return distance <= radius, distance > radius - max_bits


def plan_tree(sample: np.ndarray, levels: int) -> list | None:
    """Nested ``[vantage, radius, inner, outer]`` nodes that halve the sample."""
    if not levels or len(sample) < 2:
        return None
    vantage = int(sample[0])
    distance = np.bitwise_count(sample ^ np.uint64(vantage))
    radius = int(np.median(distance))
    inner = distance <= radius
    if inner.all():
        return None
    return [vantage, radius, plan_tree(sample[inner][::-1], levels - 1), plan_tree(sample[~inner], levels - 1)]


def close_pairs(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``max_bits``, in parts; a pair may come twice."""
    todo = [np.arange(len(prints))]
    while todo:
        rows = todo.pop()
        if len(rows) > BRUTE_ROWS:
            own = prints[rows]
            vantage = own[len(own) // 2]
            radius = int(np.median(np.bitwise_count(own ^ vantage)))
            inner, outer = split(own, int(vantage), radius, max_bits)
            if max(inner.sum(), outer.sum()) < 0.9 * len(rows):
                todo += [rows[inner], rows[outer]]
                continue
        for start in range(0, len(rows), BRUTE_ROWS):
            block = rows[start : start + BRUTE_ROWS]
            for other in range(start, len(rows), BRUTE_ROWS):
                facing = rows[other : other + BRUTE_ROWS]
                a, b = np.nonzero(np.bitwise_count(prints[block][:, None] ^ prints[facing][None, :]) <= max_bits)
                apart = block[a] != facing[b]
                if apart.any():
                    yield block[a[apart]], facing[b[apart]]


def fingerprint_links(
    prints: DataFrame, max_bits: int = 2, shard_rows: int = 8192, sample_rows: int = 65536
) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fp`` within ``max_bits`` of each other.

    Each Spark group returns a star per set of linked fingerprints instead of
    all its pairs.  The tree is planned from at most ``sample_rows``
    fingerprints so that a group gets about ``shard_rows``.
    """
    count = prints.count()
    levels = max(0, int(np.ceil(np.log2(max(1, count) / shard_rows))))
    early = prints.where(in_reach("fp", sample_rows, count)).orderBy(F.xxhash64("fp"), "fp")
    sample = early.limit(sample_rows).toPandas()["fp"] if levels else []
    tree = plan_tree(np.array(sample, dtype=np.int64).view(np.uint64), levels)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            todo = [(tree, 1, batch.column("fp").to_numpy())]
            while todo:
                node, shard, own = todo.pop()
                if node is None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), shard)), pa.array(own)], ["shard", "fp"]
                    )
                    continue
                vantage, radius, inner, outer = node
                near, far = split(own.view(np.uint64), vantage, radius, max_bits)
                todo += [(inner, 2 * shard, own[near]), (outer, 2 * shard + 1, own[far])]

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        own = group["fp"].to_numpy()
        root = np.arange(len(own))
        for a, b in close_pairs(own.view(np.uint64), max_bits):
            root = local_roots(len(own), np.r_[np.arange(len(own)), a], np.r_[root, b])
        moved = root != np.arange(len(own))
        return pd.DataFrame({"a": own[moved], "b": own[root[moved]]})

    shards = prints.select("fp").mapInArrow(dealt, "shard long, fp long")
    return shards.groupBy("shard").applyInPandas(linked, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fp`` (signed long), ``component_id``, the smallest
    doc_id that can be reached over links, ``root``, a fingerprint that names the
    group, and ``text_key``, one row per input row.  Null and
    empty texts have fingerprint 0 and link with each other.  A null doc_id is
    passed on and never names a group that has another id.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    prints = cut_lineage(with_fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    nodes = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    named = cut_lineage(
        distinct.join(nodes, "fp", "left").select(
            "fp", "first_id", F.coalesce("component", "fp").alias("root")
        )
    )
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id")).hint("rebalance")
    groups = named.join(smallest, "root").select("fp", "component_id", "root")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id", "root", "text_key")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group.

    The document with the group's smallest doc_id stays, once even if its row
    is repeated.  Different texts with one doc_id are judged each for itself.  Rows
    without a doc_id stay, as nothing can name them.  All columns are passed on unchanged.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").groupBy("root", "doc_id").agg(F.min("text_key").alias("__text"))
    kept = first.select(F.col("doc_id").alias("__kept"), "__text")
    own = docs.withColumn("__key", text_key(docs))
    named = own.join(kept, (own["doc_id"] == kept["__kept"]) & (own["__key"] == kept["__text"]), "left_semi")
    return named.dropDuplicates(["doc_id", "__key"]).drop("__key").unionByName(docs.where(docs["doc_id"].isNull()))
