"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Each source has a tree over its documents in order of their ids, and a tree over
the sources' roots stands above them.  Trees are hashed by time-forward
processing: nodes are visited in order of their labels, and a priority queue
brings each node the digests that its children have sent.  A second sweep goes
through the nodes backwards and hands each proof on from parent to child.

Blocks of BLOCK neighbouring nodes form one tier of a tree.  Spark sorts the
messages between tiers by block and place, on disk if need be, so the queue in a
task's memory never holds more than a few messages per level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.components import cut_lineage

FAN = 16
BLOCK = FAN**3
OUTPUT_ROWS = 1024


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values as text, each led by its length in bytes; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def joint_digest(digests: Iterable[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def node_label(level: int, index: int, size: int) -> tuple[int, int]:
    """The last of ``size`` leaves below a node, and the node's level: children come before parents."""
    return min((index + 1) * FAN**level, size) - 1, level


def inner_nodes(leaves: list[str], levels: int) -> Iterator[tuple[int, int, list[str]]]:
    """Level, index and children's digests of every inner node, in order of their labels."""
    queue: list[tuple[tuple[int, int], int, str]] = []
    for place, digest in enumerate(leaves):
        if levels:
            heappush(queue, (node_label(1, place // FAN, len(leaves)), place, digest))
        while queue and queue[0][0][0] == place:
            label, first, digest = heappop(queue)
            run = [digest]
            while queue and queue[0][0] == label:
                run.append(heappop(queue)[2])
            level, index = label[1], first // FAN
            yield level, index, run
            if level < levels:
                heappush(queue, (node_label(level + 1, index // FAN, len(leaves)), index, joint_digest(run)))


def leaf_proofs(leaves: list[str], levels: int, above: str) -> list[str]:
    """The proof of every leaf, given the proof ``above`` of their common root."""
    if not levels:
        return [above] * len(leaves)
    proofs = [""] * len(leaves)
    queue = [((1, 0), above)]
    for level, index, run in reversed(list(inner_nodes(leaves, levels))):
        _, rest = heappop(queue)
        for i, child in enumerate(range(index * FAN, index * FAN + len(run))):
            proof = "".join([*run[:i], ".", *run[i + 1 :], ",", rest])
            if level == 1:
                proofs[child] = proof
            else:
                last, below = node_label(level - 1, child, len(leaves))
                heappush(queue, ((-last, -below), proof))
    return proofs


def levels_above(total: int) -> int:
    """Levels of a block in a tree (or tier) of ``total`` nodes."""
    levels, nodes = 0, min(total, BLOCK)
    while nodes > 1:
        levels, nodes = levels + 1, -(-nodes // FAN)
    return levels


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of each block; the first two columns name the tree and the block."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, block in groupby(rows, key=itemgetter(0, 1)):
        yield key, list(block)


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def with_places(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's ``place`` in its ``tree`` and the tree's ``total`` of nodes.

    Ranges of the sorted nodes are counted first, so that no task needs a whole tree.
    """
    keys = [*order, "stored"]
    stored = cut_lineage(nodes.withColumn("stored", F.monotonically_increasing_id()))
    ranged = cut_lineage(stored.repartitionByRange("tree", *keys).withColumn("range", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("size"))
    starts = counts.select(
        F.col("tree").alias("own_tree"),
        F.col("range").alias("own_range"),
        (F.sum("size").over(tree.orderBy("range")) - F.col("size")).alias("start"),
        F.sum("size").over(tree).alias("total"),
    )
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*keys)) - 1
    numbered = ranged.withColumn("inside", inside)
    same = F.col("tree").eqNullSafe(F.col("own_tree")) & (F.col("range") == F.col("own_range"))
    placed = numbered.join(starts, same).withColumn("place", F.col("start") + F.col("inside"))
    return cut_lineage(placed.select(*nodes.columns, "place", "total"))


def tree_tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and above them the roots of their blocks, tier by tier, up to one node per tree.

    There are at least two tiers: a lone node is its own root.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for (tree, block), rows in blocks_of(batches):
            leaves, total = [r[4] for r in rows], rows[0][3]
            top = [leaves, *(run for _, _, run in inner_nodes(leaves, levels_above(total)))][-1]
            found.append((tree, block, -(-total // BLOCK), joint_digest(top) if total > 1 else top[0]))
            if len(found) == OUTPUT_ROWS:
                yield packed(found)
                found = []
        if found:
            yield packed(found)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["tree", "place", "total", "digest"])

    tiers = [nodes]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("total")).first()[0] or 0) > 1:
        block = F.floor(F.col("place") / BLOCK).alias("block")
        dealt = in_blocks(tiers[-1].select("tree", block, "place", "total", "digest"))
        tiers.append(cut_lineage(dealt.mapInArrow(hashed, "tree string, place long, total long, digest string")))
    return tiers


def with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Adds ``top`` (the root of a node's tree) and ``proof`` to ``nodes``.

    ``above`` has them for the nodes one tier up (``tree, place, top, proof``).
    Each of its rows is sorted before the block that it belongs to.
    """
    block = F.floor(F.col("place") / BLOCK).alias("block")
    own = [c for c in nodes.columns if c not in ("tree", "place", "total", "digest")]
    asked = nodes.select("tree", block, "place", "total", "digest", *own)
    told = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), F.col("top").alias("digest"), "proof")
    fields = [f for f in asked.schema if f.name != "block"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", top string, proof string"

    def proved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = first.schema.remove(first.schema.get_field_index("block")).remove(first.num_columns - 2)
        schema = schema.append(pa.field("top", pa.string())).append(pa.field("proof", pa.string()))
        for _, (message, *rows) in blocks_of(b for part in ([first], batches) for b in part):
            top, rest = message[4], message[-1]
            found = leaf_proofs([r[4] for r in rows], levels_above(rows[0][3]), rest)
            for start in range(0, len(rows), OUTPUT_ROWS):
                full = [(r[0], *r[2:-1], top, p) for r, p in zip(rows[start : start + OUTPUT_ROWS], found[start:])]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*full), schema)], schema=schema)

    return in_blocks(asked.unionByName(told, allowMissingColumns=True)).mapInArrow(proved, kinds)


def proved_tree(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest tier with ``top`` and ``proof``, given those of the highest one."""
    for tier in reversed(tiers[:-1]):
        above = with_proofs(tier, above)
    return above


def dataset_manifest(leaves: DataFrame) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to every row of ``leaves``.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf`` (see row_digest); its other
    columns are passed on, and must not be called tree, place, total, digest,
    top, range, stored or inside.  ``subroot`` is the root of the source's tree, and
    ``root`` that of the whole dataset.  A proof lists, per level from the leaf up,
    the other digests that are hashed together with the leaf's own, whose place a
    full stop marks; see folded_root and proof_digests.  Null sources and ids come
    first, and rows with the same id are ordered by their digest.  An empty
    table gives no rows.
    """
    named = leaves.withColumnsRenamed({"source": "tree", "leaf": "digest"})
    trees = tree_tiers(with_places(named, "doc_id", "digest"))
    subroots = trees[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("source"), "digest")
    forest = tree_tiers(with_places(subroots, "source"))
    top = forest[-1].select("digest").first()
    root = F.lit(top.digest if top else None).cast("string")
    end = forest[-1].withColumns({"top": F.col("digest"), "proof": F.lit("")})
    proved = proved_tree(forest, end)
    above = proved.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "proof")
    found = proved_tree(trees, above).withColumnsRenamed({"tree": "source", "digest": "leaf", "top": "subroot"})
    return found.select(*leaves.columns, "subroot", root.alias("root"), "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    steps = F.filter(F.split(proof, ","), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit("."), digest), 256))


def proof_digests(proof: Column) -> Column:
    """The digests of a proof alone, from the leaf up and from left to right."""
    return F.translate(proof, ".,", "")
