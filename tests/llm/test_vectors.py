"""Vector links and searches against computing every pair."""

import numpy as np

from headcount.llm import jobs
from headcount.llm.vectors import near_duplicate_vectors, top_products


def made_vectors():
    rng = np.random.default_rng(4)
    rows = []
    for i in range(60):
        base = rng.standard_normal(24)
        for _ in range(int(rng.choice([1, 2, 30]))):
            rows.append((len(rows), (base + rng.standard_normal(24) * 0.12).tolist(), i % 3))
    rows += [(len(rows) + i, rows[5][1], rows[5][2]) for i in range(600)]  # one very common vector
    n = len(rows)
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 20, rows[5][1], None)]
    return rows


def test_links_and_components(spark):
    rows = made_vectors()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, n int")
    got = {r.vec_id: r for r in near_duplicate_vectors(docs).collect()}
    assert len(got) == len(rows)
    good = [r for r in rows if r[1] and len(r[1]) == 24 and r[2] is not None and None not in r[1]
            and np.isfinite(r[1]).all() and any(r[1])]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    links = {r[0]: n - 1 for r, n in zip(good, near.sum(1).tolist())}
    found = sum(got[i].n_links for i in links)
    assert 0.99 * sum(links.values()) <= found <= sum(links.values())
    assert all(got[i].n_links <= n for i, n in links.items())
    for vec_id, row in got.items():
        assert row.kept == (row.component_id == vec_id)
        if not links.get(vec_id):
            assert row.n_links == 0 and row.component_id == vec_id
    assert near_duplicate_vectors(docs.limit(0)).collect() == []


def test_highest_products(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    data = np.floor(np.array([r.embedding for r in rows], dtype=float) * 256).astype(int)
    ids, want = np.array([r.vec_id for r in rows]), set()
    for i in np.flatnonzero(ids % 50 == 0):
        scores = data @ data[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want |= {(int(ids[i]), rank + 1, int(ids[j]), int(scores[j])) for rank, j in enumerate(order)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, sf001).collect()} == want


def test_few_vectors_and_ties(spark):
    rows = [(1, [3, 0]), (2, [3, 0]), (3, None), (4, [0, 0]), (5, [3, 0])]
    docs = spark.createDataFrame(rows, "id long, vector array<long>")
    got = sorted(map(tuple, top_products(docs, docs.where("id in (1, 3)"), k=5).collect()))
    assert got == [(1, 1, 2, 9), (1, 2, 5, 9), (1, 3, 4, 0)]
    assert top_products(docs.limit(0), docs, k=5).collect() == []
