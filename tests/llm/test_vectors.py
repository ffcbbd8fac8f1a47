"""Vector operators against brute force, on small vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from remodel.llm import topk, veclinks, vectors

SCHEMA = "vec_id long, embedding array<double>, row long, block string"


def _table(spark, items):
    return spark.createDataFrame([(k, v, 0, "b") for k, v in items], SCHEMA)


def _made(rng, n=300, width=12):
    centres = rng.normal(size=(n // 3, width))
    x = centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, width)) * 0.1
    x[:40] = x[0] * np.linspace(1, 3, 40)[:, None]
    odd = [None, [], [0.0] * width, [float("nan")] * width, [None] + [1.0] * (width - 1), [float("inf")] * width]
    return x, [(k, v.tolist()) for k, v in enumerate(x)] + [(1000 + k, v) for k, v in enumerate(odd)]


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors.cut_blocks, "__defaults__", (64,))
    x, items = _made(np.random.default_rng(1))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    first = np.arange(len(x))
    for _ in range(len(x)):
        first = np.where(linked, first[None], len(x)).min(1)
    got = {r.vec_id: r for r in veclinks.near_duplicate_vectors(_table(spark, items)).collect()}
    assert [got[k].n_links for k in range(len(x))] == (linked.sum(1) - 1).tolist()
    assert [got[k].component_id for k in range(len(x))] == first.tolist()
    assert all(r.kept == (r.component_id == k) for k, r in got.items())
    assert all(got[k].n_links == 0 and got[k].kept for k in got if k >= 1000)
    assert veclinks.near_duplicate_vectors(_table(spark, [])).count() == 0


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors.cut_blocks, "__defaults__", (64,))
    x, items = _made(np.random.default_rng(2))
    whole = np.floor(x * 20)
    table = _table(spark, [(k, None if v is None else [None if c is None else float(np.floor(c * 20)) for c in v])
                           for k, v in items])
    rows = topk.top_products(table, F.col("vec_id") % 50 == 0, vector="embedding").collect()
    products = (whole @ whole.T).astype(int)
    zero = np.zeros(len(x) + 1, int)
    for q in range(0, len(x), 50):
        ids = [*range(len(x)), 1002]
        scores = dict(zip(ids, [*products[q], zero[0]]))
        best = sorted((k for k in ids if k != q), key=lambda k: (-scores[k], k))[:10]
        assert [(r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] == \
            [(k, scores[k]) for k in best]
    assert topk.top_products(_table(spark, []), F.lit(True), vector="embedding").count() == 0


def test_many_zero_vectors_are_spread_over_blocks(spark, monkeypatch):
    sizes, cut_blocks = [], vectors.cut_blocks

    def cut(rows):
        blocks = cut_blocks(rows, 64)
        sizes.extend(r["count"] for r in blocks.rows.groupBy("block").count().collect())
        return blocks

    monkeypatch.setattr(vectors, "cut_blocks", cut)
    items = [(k, [float(k % 7 + 1), 1.0] if k < 100 else [0.0, 0.0]) for k in range(400)]
    rows = topk.top_products(_table(spark, items), F.col("vec_id") == 399, k=3, vector="embedding").collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in rows) == [(1, 0, 0), (2, 1, 0), (3, 2, 0)]
    assert sum(sizes) == 400 and max(sizes) < 100
