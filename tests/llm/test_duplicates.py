import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

from logtide.llm import embedding_dedup, simhash_dedup
from logtide.llm.components import connected_components, local_roots


def test_components_follow_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 131)} | {i: 7 for i in [7, *range(200, 260)]}


def test_fingerprint_takes_the_majority_of_shingle_hashes():
    words = "one Two three\tfour two".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(3)]
    wanted = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash_dedup.fingerprint("one Two three\tfour two") == wanted
    assert simhash_dedup.fingerprint("Few words") == xxhash.xxh64_intdigest("few words", 42)
    assert simhash_dedup.fingerprint(" \n") == simhash_dedup.fingerprint(None) == 0


def test_vantage_tree_finds_every_close_pair(spark):
    random = np.random.default_rng(5)
    far = random.integers(0, 2**63, 3000, dtype=np.uint64)
    bits = random.integers(0, 64, (2, 3000)).astype(np.uint64)
    near = far ^ (np.uint64(1) << bits[0]) ^ (np.uint64(1) << bits[1])
    prints = np.unique(np.r_[far, near])
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    links = simhash_dedup.fingerprint_links(table, 2, shard_rows=400, sample_rows=1000)
    found = {r.node: r.component for r in connected_components(links).collect()}
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2)
    roots = local_roots(len(prints), a, b)
    names = [found.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len(set(zip(names, roots))) == len(set(names)) == len(set(roots))


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    groups = {r.doc_id: r.component_id for r in simhash_dedup.simhash_groups(odd_docs).collect()}
    assert groups[2] == groups[1] == 1 and groups[5] == groups[4] == 4 and groups[3] == 3
    kept = simhash_dedup.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 6]
    assert simhash_dedup.drop_near_copies(no_docs).count() == 0


def test_texts_that_share_an_id_are_judged_each_for_itself(spark):
    copied, clean, other = "one two three four five", "nobody else wrote these words", "a third text that stands alone"
    more = "and a fourth one of its own"
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, clean), (3, clean), (4, other), (4, copied), (4, more)], "doc_id long, text string")
    kept = simhash_dedup.drop_near_copies(docs).collect()
    assert {tuple(r) for r in kept} == {(1, copied), (2, clean), (4, other), (4, more)} and len(kept) == 4


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(9)
    centres = random.standard_normal((60, 16))
    rows = np.r_[np.repeat(centres[:3], 40, 0) + random.normal(0, 0.2, (120, 16)), centres, centres[:5]].astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15]
    data = [(i, v.tolist(), "x") for i, v in enumerate(rows)] + [(1000 + i, v, "x") for i, v in enumerate(odd + odd)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, node string")
    found = {r.vec_id: r for r in embedding_dedup.embedding_groups(table, block_rows=16).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    roots = local_roots(len(rows), *np.nonzero(near))
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == roots.tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(12))
    assert embedding_dedup.embedding_groups(table.where("false")).count() == 0


def test_close_pairs_of_a_dense_topic_are_found(spark):
    random = np.random.default_rng(4)
    topic, unit = random.standard_normal(32), lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    one = unit(2 * unit(topic) + unit(random.standard_normal((1500, 32))))
    rows = np.r_[one, unit(one + 0.25 * unit(random.standard_normal((1500, 32))))].astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r.component_id for r in embedding_dedup.embedding_groups(table, 0.965, passes=4, window=8).collect()}
    unit_rows = unit(rows.astype(float))
    left, right = np.nonzero(np.triu(unit_rows @ unit_rows.T >= 0.965, 1))
    assert len(left) >= 1000
    assert np.mean([found[a] == found[b] for a, b in zip(left.tolist(), right.tolist())]) >= 0.99


def test_rows_on_two_sides_of_a_task_edge_are_compared(spark):
    # all vectors are close, so every neighbour in the sorted order is a link
    rows = np.random.default_rng(6).normal(1, 0.01, (40, 8)).tolist()
    vectors = spark.createDataFrame(list(enumerate(rows)), "node long, vector array<float>")
    links = embedding_dedup.neighbour_links(vectors, 8, 0.95, passes=1, window=2).collect()
    assert not local_roots(40, np.array([r.a for r in links]), np.array([r.b for r in links])).any()


def test_a_single_link_in_a_dense_topic_is_found(spark, scratch_dir):
    random, unit = np.random.default_rng(7), lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    rows = unit(2 * unit(random.standard_normal(64)) + unit(random.standard_normal((20_000, 64))))
    aside = random.standard_normal(64)
    aside = unit(aside - aside @ rows[5] * rows[5])
    rows[17_000] = 0.951 * rows[5] + np.sqrt(1 - 0.951**2) * aside
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": pa.array(list(rows.astype(np.float32)))})
    pq.write_table(table, f"{scratch_dir}/rows.parquet")
    linked = embedding_dedup.embedding_groups(spark.read.parquet(f"{scratch_dir}/rows.parquet")).where("n_links > 0")
    assert {tuple(r)[:3] for r in linked.collect()} == {(5, 1, 5), (17_000, 1, 5)}
