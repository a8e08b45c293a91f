import math

import numpy as np

from brewlake.llm.vector_search import competitors, nearest_vectors, quantised, top_k


def brute_force(rows, queries, k):
    clean = [(i, [math.floor(64 * v) for v in x]) for i, x in rows if x is not None and all(v is not None and math.isfinite(v) for v in x)]
    out = set()
    for q, a in clean:
        if queries(q):
            scored = sorted((-sum(s * t for s, t in zip(a, b)), i) for i, b in clean if i != q)[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    return out


ROWS = [
    (0, [0.5, -0.5, 0.1]),
    (1, [0.5, -0.5, 0.1]),
    (2, [0.5, -0.5, 0.1]),
    (3, None),
    (4, [float("nan"), 0.0, 0.0]),
    (5, [None, 0.0, 0.0]),
    (6, [float("inf"), 0.0, 0.0]),
    (7, [-0.9, 0.9, 0.0]),
    (8, [0.0, 0.0, 0.0]),
    (9, [-0.001, 0.2, 0.9]),
]


def test_matches_brute_force(spark):
    frame = spark.createDataFrame([(i, x, "clash") for i, x in ROWS], "vec_id long, embedding array<float>, score string")
    vectors = quantised(frame)
    for k, passes in ((2, 100), (20, 2)):
        got = {tuple(r) for r in top_k(vectors, vectors, k, passes).collect()}
        assert got == brute_force([(i, x if x is None else [None if v is None else float(np.float32(v)) for v in x]) for i, x in ROWS], lambda q: True, k)
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_leaves_out_only_vectors_below_the_floor():
    rng = np.random.default_rng(0)
    for trial in range(50):
        lists = rng.integers(-30, 30, (16, 300)) * (rng.random((16, 300)) < 0.5)
        query, floor = rng.integers(-30, 30, 16), float(rng.integers(-500, 4000))
        live, score = competitors(query, lists, lists.max(1), lists.min(1), floor)
        every = query @ lists
        assert np.array_equal(live, np.flatnonzero(every >= floor)) and np.array_equal(score, every[live])


def test_whole_table_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert {tuple(r) for r in nearest_vectors(spark, folder).collect()} == brute_force(rows, lambda q: q % 20 == 0, 20)
