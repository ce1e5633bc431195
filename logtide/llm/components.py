"""Connected components of links between ids, on Spark and inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions is linked to.

    ``left`` and ``right`` hold the two ends of each link.
    """
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for linked nodes.

    ``links`` has two long columns ``a`` and ``b``.  Loops and repeated links
    are allowed, and links with a null end are ignored.  Nodes are re-hung
    under smaller neighbours, first those above a node and then those below
    it, until every component is a star around its smallest node.  A step
    needs only minima per node and joins whose large keys Spark can split, so
    a node with very many links is no obstacle.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = cut_lineage(
        links.where(F.col("a") != F.col("b")).select(high.alias("u"), low.alias("v")).distinct()
    )
    seen = None
    while (state := _fingerprint(edges)) != seen:
        seen = state
        edges = cut_lineage(_hang_lower(_hang_upper(edges)))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    # 32-bit halves keep the sums from overflowing
    mark = F.xxhash64("u", "v")
    return tuple(
        edges.agg(
            F.count("*"),
            F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF))),
            F.sum(F.shiftrightunsigned(mark, 32)),
        ).first()
    )


def _hang_upper(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of its neighbourhood."""
    least = edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m")).hint("rebalance")
    return (
        edges.join(least, "v", "left")
        .select("u", F.coalesce("m", "v").alias("v"))
        .distinct()
    )


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    spread = least.hint("rebalance")
    moved = edges.join(spread, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).union(moved).distinct()
