import hashlib

import numpy as np

from logtide.llm.queries import compressed_vectors
from logtide.llm.vector_codes import encode_vectors


def brute_force(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks with every distance worked out."""
    whole = np.floor(rows.astype(float) * 256).astype(np.int64).reshape(len(rows), 16, -1)
    books = whole[:64].swapaxes(0, 1).copy()
    for turn in range(3):
        apart = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        codes = apart.argmin(2)
        for part in range(16 if turn < 2 else 0):
            for entry in np.unique(codes[:, part]):
                own = whole[codes[:, part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    return codes, apart.min(2).sum(1), books


def test_codes_equal_brute_force(spark, scratch_dir):
    random = np.random.default_rng(8)
    rows = random.normal(0, 0.2, (900, 32)).astype(np.float32)
    rows[100:200] = rows[:100]
    rows[200:230] = np.round(rows[200:230], 1)
    labels = [None if i % 7 == 0 else i % 3 for i in range(len(rows))]
    odd = [None, [None] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31]
    data = [(i, v.tolist(), k, 1) for i, (v, k) in enumerate(zip(rows, labels))] + [(-i, v, 1, 1) for i, v in enumerate(odd, 1)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, code int").repartition(5)
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    codes, errors, books = brute_force(rows)
    found = {r.vec_id: r for r in compressed_vectors(spark, scratch_dir).collect()}
    assert len(found) == len(rows)
    digest = hashlib.sha256(",".join(str(n) for n in books.ravel()).encode()).hexdigest()
    for i in range(len(rows)):
        label_error = sum(int(e) for e, k in zip(errors, labels) if k == labels[i])
        assert tuple(found[i]) == (i, bytes(codes[i].tolist()).hex(), errors[i], label_error, digest)


def test_odd_vectors(spark):
    kinds = "vec_id long, embedding array<float>, label string"
    rows = [(1, [], "a"), (2, [1.0, 2.0], None), (2, [1.0, 2.0], None), (None, [3e38, -3e38, 0.0], "a"), (3, None, "b")]
    found, books = encode_vectors(spark.createDataFrame(rows, kinds))
    assert sorted((r.vec_id or 0, r.error) for r in found.collect()) == [(0, 0), (1, 0), (2, 0), (2, 0)]
    assert books.entries.shape == (16, 4, 1)
    nothing, books = encode_vectors(spark.createDataFrame(rows[-1:], kinds))
    assert nothing.count() == 0 and books is None
