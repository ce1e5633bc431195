"""Near-duplicate vectors by sorted random projections.

Each pass gives every vector a key of random hyperplane sides, packed into one
number, and sorts by it, so that similar vectors tend to lie close together.
Every vector is compared with a bounded number of neighbours in the sorted
order.  Pairs that reach the cosine threshold become links, and linked vectors form
components.  Links inside a component are then counted exactly.

How many passes find nearly all links depends on how densely the vectors lie.  So
the search measures itself: some vectors get a made-up partner just inside the
threshold, and passes with fresh hyperplanes follow until nearly all of these
partners have been met.  Real links can be rare or absent without ending it early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import connected_components, cut_lineage, local_roots
from logtide.llm.samples import in_reach

SEED = 20240301
#: Links, and the outer rows of each task with its number, its size and their places in it.
EDGE_ROWS = pa.schema(
    [
        ("a", pa.int64()), ("b", pa.int64()), ("part", pa.int32()), ("size", pa.int64()), ("place", pa.int64()),
        ("pass", pa.int32()), ("probe", pa.bool_()), ("vector", pa.list_(pa.float32())),
    ]
)
#: Vectors that get a made-up partner, at most, and the share of partners that must be met.
PROBES = 2000
PROBES_MET = 0.995
#: Members whose mean stands for a component's centre.
CENTRE_ROWS = 16


def usable(vector: Column) -> Column:
    """True for a vector that has a direction: all parts finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array | pd.Series, dims: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, short ones padded with zeros."""
    rows = np.zeros((len(column), dims))
    if isinstance(column, pa.Array) and len(column) and set(column.value_lengths().unique().to_pylist()) == {dims}:
        rows = column.flatten().to_numpy().astype(float).reshape(rows.shape)
        column = column.slice(0, 0)
    for i, vector in enumerate(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column):
        rows[i, : len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def joined_nodes(left: np.ndarray, right: np.ndarray, node: np.ndarray, probe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the given pairs of positions.

    Pairs with a made-up partner only count if it meets its own vector, which gives a
    link from that node to itself.
    """
    made_up = probe[left] | probe[right]
    met = np.unique(node[left[made_up & (node[left] == node[right])]])
    root = local_roots(len(node), left[~made_up], right[~made_up])
    moved = root != np.arange(len(node))
    return np.r_[node[moved], met], np.r_[node[root[moved]], met]


def neighbour_links(vectors: DataFrame, dims: int, cosine: float, passes: int, window: int, series: int = 0) -> DataFrame:
    """Links ``a``, ``b`` between neighbours in the sorted order of any pass.

    Each task unites what it finds, so a group of copies gives a star and not
    all its pairs.  Its first and last rows are then compared with those of the
    tasks next to it.  Each ``series`` has its own hyperplanes.  Rows with ``probe``
    are made-up partners of the vector with the same ``node``; meeting one gives a
    link from that node to itself.
    """
    planes = np.random.default_rng(SEED + series).standard_normal((dims, passes * 62))
    weights = 1 << np.arange(61, -1, -1)
    if "probe" not in vectors.columns:
        vectors = vectors.withColumn("probe", F.lit(False))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = unit_rows(batch.column("vector"), dims) @ planes > 0
            for k in range(passes):
                key = sides[:, 62 * k : 62 * k + 62] @ weights
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), k, dtype=np.int32)), pa.array(key), *batch.columns],
                    ["pass", "key", "node", "probe", "vector"],
                )

    def near_pairs(rows: np.ndarray, fresh: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of close rows, the second from ``fresh`` on and at most a window after the first."""
        rough = rows.astype(np.float32)
        right, left = np.nonzero(rough[fresh:] @ rough.T >= cosine - 1e-4)
        right += fresh
        ahead = (left < right) & (right - left <= window)
        left, right = left[ahead], right[ahead]
        exact = np.einsum("ij,ij->i", rows[left], rows[right]) >= cosine
        return left[exact], right[exact]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, turn, probe = np.empty(0, np.int64), np.empty((0, dims)), np.empty(0, np.int32), np.empty(0, bool)
        head, tail, count = [], [], 0
        for batch in (b.slice(i, window) for b in batches for i in range(0, b.num_rows, window)):
            own = pa.Table.from_batches([batch])
            head.append(own.slice(0, max(0, window - count)))
            count += len(own)
            joined = pa.concat_tables([*tail, own])
            tail = [joined.slice(max(0, len(joined) - window))]
            fresh = len(ids)
            ids = np.r_[ids, batch.column("node").to_numpy()]
            turn = np.r_[turn, batch.column("pass").to_numpy()]
            probe = np.r_[probe, batch.column("probe").to_numpy(zero_copy_only=False)]
            rows = np.r_[rows, unit_rows(batch.column("vector"), dims)]
            left, right = near_pairs(rows, fresh)
            same = turn[left] == turn[right]
            found = [pa.array(end) for end in joined_nodes(left[same], right[same], ids, probe)]
            yield pa.RecordBatch.from_arrays([*found, *(pa.nulls(len(found[0]), f.type) for f in list(EDGE_ROWS)[2:])], schema=EDGE_ROWS)
            ids, rows, turn, probe = ids[-window:], rows[-window:], turn[-window:], probe[-window:]
        if count:
            first = pa.concat_tables(head)
            last = tail[0].slice(max(0, len(first) + len(tail[0]) - count))
            outer = pa.concat_tables([first, last])
            places = np.r_[np.arange(len(first)), np.arange(count - len(last), count)]
            columns = [outer["node"], pa.nulls(len(outer), pa.int64()), outer["part"], pa.array(np.full(len(outer), count)), pa.array(places), outer["pass"], outer["probe"], outer["vector"]]
            yield from pa.table([c.cast(f.type) for c, f in zip(columns, EDGE_ROWS)], schema=EDGE_ROWS).combine_chunks().to_batches()

    keys = vectors.select("node", "probe", "vector").mapInArrow(keyed, "pass int, key long, node long, probe boolean, vector array<float>")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["pass", "key", "node"]
    ranged = keys.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = ranged.select(F.spark_partition_id().alias("part"), "pass", "node", "probe", "vector")
    kinds = "a long, b long, part int, size long, place long, pass int, probe boolean, vector array<float>"
    found = cut_lineage(ranged.mapInArrow(compared, kinds))
    outer = found.where("part is not null")
    # one row per task is few enough for the calling process
    starts, total = {}, 0
    for row in outer.groupBy("part").agg(F.max("size").alias("size")).orderBy("part").collect():
        starts[row.part], total = total, total + row.size
    edges = np.array(list(starts.values())[1:], np.int64)

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_numpy() + np.array([starts[p] for p in batch.column("part").to_pylist()], np.int64)
            low, high = np.searchsorted(edges, places - window, "right"), np.searchsorted(edges, places + window, "right")
            row = np.repeat(np.arange(len(places)), high - low)
            edge = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - high, high - low)
            own = batch.take(pa.array(row))
            columns = [pa.array(edge), pa.array(places[row]), *(own.column(c) for c in ("pass", "a", "probe", "vector"))]
            yield pa.RecordBatch.from_arrays(columns, ["edge", "place", "pass", "node", "probe", "vector"])

    def across(group: pd.DataFrame) -> pd.DataFrame:
        rows, place, turn, node, probe = unit_rows(group["vector"], dims), *(group[c].to_numpy() for c in ("place", "pass", "node", "probe"))
        apart = place[None, :] - place[:, None]
        a, b = np.nonzero((rows @ rows.T >= cosine) & (apart > 0) & (apart <= window) & (turn[:, None] == turn[None, :]))
        return pd.DataFrame(dict(zip("ab", joined_nodes(a, b, node, probe))))

    near = outer.select("a", "part", "place", "pass", "probe", "vector").mapInArrow(beside, "edge long, place long, pass int, node long, probe boolean, vector array<float>")
    return found.where("part is null").select("a", "b").union(near.groupBy("edge").applyInPandas(across, "a long, b long"))


def made_up_partners(vectors: DataFrame, dims: int, cosine: float) -> DataFrame:
    """``node, probe, vector`` of partners just inside the threshold for a bounded number of vectors."""
    count = vectors.count()
    wanted = min(PROBES, count)
    angle = math.acos(cosine) * 0.999

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch.column("vector"), dims)
            aside = np.stack([np.random.default_rng(abs(n)).standard_normal(dims) for n in batch.column("node").to_pylist()]) if len(rows) else rows
            aside -= np.einsum("ij,ij->i", aside, rows)[:, None] * rows
            aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
            partner = pa.array(list((math.cos(angle) * rows + math.sin(angle) * aside).astype(np.float32)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(np.ones(len(rows), bool)), partner], ["node", "probe", "vector"])

    first = vectors.where(in_reach("node", wanted, count)).orderBy(F.xxhash64("node"), "node").limit(wanted)
    return cut_lineage(first.select("node", "vector").mapInArrow(turned, "node long, probe boolean, vector array<float>"))


def linked_nodes(vectors: DataFrame, dims: int, cosine: float, passes: int, window: int) -> DataFrame:
    """``node`` and ``root`` of every vector that links with another.

    Series of passes follow each other until PROBES_MET of the made-up partners have
    been met.  Only the links of past series are kept.
    """
    partners = made_up_partners(vectors, dims, cosine)
    wanted = PROBES_MET * partners.count()
    every = vectors.select("node", F.lit(False).alias("probe"), "vector").union(partners)
    links, series = None, 0
    while True:
        found = neighbour_links(every, dims, cosine, passes, window, series)
        links = cut_lineage((found if links is None else links.union(found)).distinct())
        series += 1
        if links.where("a = b").count() >= wanted:
            return connected_components(links.where("a <> b")).withColumnRenamed("component", "root")


def link_counts(members: DataFrame, dims: int, cosine: float, block_rows: int) -> DataFrame:
    """``node`` and ``links``: how many other rows each member of a component links with.

    ``members`` has ``component, node, copies, vector``.  Vectors within half the
    threshold angle of their component's centre all link with each other, so
    they are only counted.  The others are compared with every member, block
    against block, so that no group grows with its component.
    """
    half = math.acos(cosine) / 2 - 1e-7
    # any point may serve as the centre; the mean of some members leaves few vectors to compare
    some = F.array(*[F.min_by("vector", F.xxhash64("node", F.lit(i))) for i in range(CENTRE_ROWS)])
    place = F.sequence(F.lit(0), F.lit(dims - 1))
    mean = F.transform(
        place,
        lambda i: F.aggregate("some", F.lit(0.0), lambda total, x: total + F.coalesce(F.get(x, i), F.lit(0.0))),
    )
    centres = members.groupBy("component").agg(F.count("*").alias("rows"), some.alias("some"))
    centres = centres.select("component", "rows", mean.alias("centre"))

    def angled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centre = np.array(batch.column("centre").to_pylist(), dtype=float).reshape(-1, dims)
            norm = np.linalg.norm(centre, axis=1)
            cosines = np.einsum("ij,ij->i", unit_rows(batch.column("vector"), dims), centre) / np.where(norm, norm, 1)
            core = (np.arccos(np.clip(cosines, -1, 1)) <= half) & (norm > 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("component", "rows", "node", "copies", "vector")), pa.array(core)],
                ["component", "rows", "node", "copies", "vector", "core"],
            )

    placed = cut_lineage(
        members.join(centres.hint("rebalance"), "component")
        .select("component", "rows", "node", "copies", "vector", "centre")
        .mapInArrow(angled, "component long, rows long, node long, copies long, vector array<float>, core boolean")
    )
    weight = placed.where("core").groupBy("component").agg(F.sum("copies").alias("weight")).hint("rebalance")
    inside = placed.where("core").join(weight, "component").select("node", F.expr("weight - copies").alias("links"))

    blocks = F.ceil(F.col("rows") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    loose = placed.where("not core").select("component").distinct().hint("rebalance")
    facing = placed.join(loose, "component").withColumn("block", own).withColumn("every", F.sequence(F.lit(0), blocks - 1))
    asking = facing.where("not core").select("component", "node", "copies", "vector", "core", F.lit(True).alias("asks"), F.col("block").alias("x"), F.explode("every").alias("y"))
    asked = facing.select("component", "node", "copies", "vector", "core", F.lit(False).alias("asks"), F.explode("every").alias("x"), F.col("block").alias("y"))

    def counted(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        one, many = group[asks], group[~asks]
        if one.empty or many.empty:
            return pd.DataFrame({"node": [], "links": []}).astype("int64")
        near = unit_rows(one["vector"], dims) @ unit_rows(many["vector"], dims).T >= cosine
        near &= one["node"].to_numpy()[:, None] != many["node"].to_numpy()[None, :]
        core = many["core"].to_numpy()
        back = near[:, core].T @ one["copies"].to_numpy()
        return pd.DataFrame(
            {
                "node": np.r_[one["node"].to_numpy(), many["node"].to_numpy()[core]],
                "links": np.r_[near @ many["copies"].to_numpy(), back],
            }
        )

    outside = asking.union(asked).groupBy("component", "x", "y").applyInPandas(counted, "node long, links long")
    return inside.union(outside).groupBy("node").agg(F.sum("links").alias("links"))


def embedding_groups(
    vectors: DataFrame, cosine: float = 0.95, passes: int = 4, window: int = 512, block_rows: int = 2048
) -> DataFrame:
    """Direct links and component of every vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``vec_id, n_links, component_id, kept`` with one row per input row:
    the number of other rows at ``cosine`` or more, the smallest vec_id that
    can be reached over links, and whether that is the row's own.  Vectors that
    are null, empty, zero or hold null or non-finite parts link with nothing,
    not even with copies of themselves.  Vectors of different lengths are
    compared as if the shorter one ended in zeros.  Repeated rows count as
    different vectors.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
    good = rows.where(usable(F.col("vector")))
    # +0.0 turns -0.0 into 0.0, so equal vectors have equal values
    exact = good.withColumn("vector", F.transform("vector", lambda x: (x + F.lit(0.0)).cast("float")))
    distinct = exact.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct.select(F.xxhash64("vector").alias("node"), "vector", "first_id", "copies"))
    dims = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    nodes = cut_lineage(linked_nodes(distinct.select("node", "vector"), dims, cosine, passes, window))
    members = distinct.join(nodes, "node").select(F.col("root").alias("component"), "node", "copies", "vector")
    counts = link_counts(members, dims, cosine, block_rows)
    names = distinct.join(nodes, "node").groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = nodes.join(names.hint("rebalance"), "root").join(counts, "node").select("node", "component_id", "links")
    found = cut_lineage(
        distinct.join(linked, "node", "left").select(
            "node",
            F.coalesce("component_id", "first_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    marked = exact.select("vec_id", F.xxhash64("vector").alias("node")).join(found, "node")
    matched = marked.select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("vector"))).select("vec_id", F.lit(0).cast("long").alias("n_links"), (F.col("vec_id") + 0).alias("component_id"))
    return matched.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
