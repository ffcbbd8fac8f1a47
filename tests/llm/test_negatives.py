"""Hard negatives equal a search that scores every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from remodel.llm import negatives


def _expected(rows, anchor):
    rows = [r for r in rows if None not in r[:3] and r[2] and None not in r[2] and np.isfinite(r[2]).all()]
    width = max(len(r[2]) for r in rows)
    x = np.array([r[2] + [0.0] * (width - len(r[2])) for r in rows]).astype(np.int64)
    out = []
    for a, (vec_id, label, _) in enumerate(rows):
        if not anchor(vec_id):
            continue
        score = x @ x[a]
        order = sorted((k for k in range(len(rows)) if k != a), key=lambda k: (-score[k], rows[k][0]))
        for p in [k for k in order if rows[k][1] == label][:5]:
            near = [k for k in order if rows[k][1] != label and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            out += [(vec_id, rows[p][0], rank, rows[k][0], score[p], score[k]) for rank, k in enumerate(near[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_negatives_equal_brute_force(spark, monkeypatch, small):
    if small:  # many clusters, cells and stretches
        for name, value in {"ANCHORS": 5, "CLUSTERS": 5, "MEMBERS": 7, "CANDIDATES": 20, "GROWTH": 2, "STEP": 8}.items():
            monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8)) * 40
    rows = []
    for k in range(400):
        v = np.floor(centres[k % 6] + rng.normal(size=8) * rng.choice([1, 30])).tolist()
        if k % 9 == 0:
            v = np.floor(centres[0]).tolist()  # a large group of copies
        rows.append((k, int(rng.integers(0, 4)), v))
    # odd rows: nulls, no length, not finite, shorter, empty
    rows += [(None, 1, [1.0] * 8), (500, None, [1.0] * 8), (510, 1, None), (520, 1, [0.0] * 8), (530, 2, [float("nan")] * 8),
             (540, 1, [None] + [1.0] * 7), (550, 2, [70.0, 3.0]), (560, 3, []), (570, 9, [5.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, label int, v array<double>").withColumn("row", F.lit("x"))
    got = negatives.mine_negatives(table.repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _expected(rows, lambda i: i % 10 == 0)


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, label int, v array<double>")
    assert negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
