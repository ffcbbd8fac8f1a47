"""The manifest equals a tree built level by level on the driver, at every size around a block."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from remodel.llm import manifest


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _climb(nodes):
    """Root of a list of digests and each one's siblings, level by level."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, groups = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k, members in enumerate(below[at:at + 16]):
                for m in members:
                    paths[m].append("".join(run[:k] + run[k + 1:]))
            parents.append(_h(*run))
            groups.append([m for members in below[at:at + 16] for m in members])
        nodes, below = parents, groups
    return nodes[0], ["".join(p) for p in paths]


def _expected(rows):
    """(leaf, subroot, root, siblings) by row number, from (number, source, doc_id, leaf)."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0, r[3])):
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _climb([r[3] for r in by_source[s]]) for s in sources}
    root, upper = _climb([trees[s][0] for s in sources])
    return {r[0]: (r[3], trees[s][0], root, low + high)
            for s, high in zip(sources, upper) for r, low in zip(by_source[s], trees[s][1])}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 4097, None: 3, "": 16, "é": 17, "b": 256},
                                   {f"s{k}": 1 + k % 3 for k in range(40)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(s, k // 2 if k % 7 else None) for s, n in sizes.items() for k in range(n)]
    rows = [(k, s, d, _h(str(k))) for k, (s, d) in enumerate(rows)]
    table = spark.createDataFrame(rows, "tree long, source string, witness long, leaf string") \
        .withColumnRenamed("witness", "doc_id").repartition(5)
    got = manifest.build_manifest(table, "source", "doc_id")
    assert got.columns == ["tree", "source", "doc_id", "leaf", "subroot", "root", "witness"]
    want = _expected(rows)
    found = got.select("tree", "leaf", "subroot", "root", manifest.siblings("witness").alias("s"),
                       manifest.fold(F.col("leaf"), "witness").alias("folded"),
                       manifest.fold(F.sha2("leaf", 256), "witness").alias("changed")).collect()
    assert {r.tree: (r.leaf, r.subroot, r.root, r.s) for r in found} == want and len(found) == len(rows)
    assert all(r.folded == r.root != r.changed for r in found)
    checked = manifest.verify_rows(table.withColumn("found", F.when(F.col("tree") % 3 == 0, F.sha2("leaf", 256))),
                                   "source", "doc_id")
    assert checked.where(F.col("verified") == (F.col("tree") % 3 == 0)).count() == 0


def test_leaf_digest_and_empty_table(spark):
    table = spark.createDataFrame([(12, None, "é")], "a long, b string, c string")
    assert table.select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == _h("2:12", "-", "2:é")
    empty = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert manifest.build_manifest(empty, "source", "doc_id").count() == 0
