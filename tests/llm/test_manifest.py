import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from logtide.llm.dataset_manifest import FAN, dataset_manifest, folded_root, proof_digests, row_digest
from logtide.llm.queries import verified_documents


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and per leaf its place and run at every level."""
    paths, nodes, spots = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
        for path, spot in zip(paths, spots):
            path.append((spot % FAN, runs[spot // FAN]))
        nodes, spots = [digest("".join(run)) for run in runs], [spot // FAN for spot in spots]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    """The result of the query, worked out from whole lists."""

    def leaf(values):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(row), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[1] for x in sorted(groups[s], key=lambda x: (x[0], x[1]))]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    found = {}
    for s, upper in zip(order, above):
        for (doc_id, own, row), lower in zip(sorted(groups[s], key=lambda x: (x[0], x[1])), trees[s][1]):
            path = lower + upper
            siblings = "".join("".join(run[:i] + run[i + 1 :]) for i, run in path)
            shown = own
            if zlib.crc32(str(doc_id).encode()) % 5 == 0 and row[4]:
                shown = leaf((*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4])))
            for i, run in path:
                shown = digest("".join([*run[:i], shown, *run[i + 1 :]]))
            found[doc_id] = (own, trees[s][0], root, digest(siblings), shown, shown == root)
    return found


@pytest.mark.parametrize("many", [5000, 1])
def test_manifest_equals_whole_lists(spark, scratch_dir, many):
    # one source has more documents than a block, one has a single document
    sources = ["big"] * many + ["é", None, None, "b", "B", ""] + ["mid"] * 17
    texts = ["Some TEXT É", None, "", "all lower"]
    rows = [(7 * i, s, [None, "en"][i % 2], i, texts[i % 4]) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.withColumns({"tree": F.lit("x"), "place": F.lit(1), "proof": F.lit(2)}).write.parquet(f"{scratch_dir}/documents.parquet")
    found = verified_documents(spark, scratch_dir).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(rows) and len(found) == len(rows)
    assert {r.verified for r in found} == {True, False}


def test_odd_manifests(spark, odd_docs, no_docs):
    def leaves(docs):
        return docs.select("doc_id", "source", row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))

    found = dataset_manifest(leaves(odd_docs)).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 8 and all(r.folded == r.root == r.subroot for r in found)
    assert dataset_manifest(leaves(no_docs)).count() == 0
    one = dataset_manifest(leaves(odd_docs.where("doc_id = 1"))).first()
    assert one.root == one.leaf and one.proof == ""


def test_one_proof_by_hand(spark):
    leaves = spark.createDataFrame([(i, "s", str(i) * 64) for i in range(3)], "doc_id int, source string, leaf string")
    rows = dataset_manifest(leaves).select("doc_id", "root", proof_digests(F.col("proof")).alias("others")).collect()
    assert {r.root for r in rows} == {digest("0" * 64 + "1" * 64 + "2" * 64)}
    assert {r.doc_id: r.others for r in rows}[1] == "0" * 64 + "2" * 64
