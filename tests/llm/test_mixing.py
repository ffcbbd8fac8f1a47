"""The source mix against a loop over the documents, and its order when read back."""

from collections import Counter

import pytest

from remodel.llm import mixing, repeats

WEIGHTS, SHARE, MOST = (3, 1, 2), 1.5, 2


def _targets(sizes):
    """Words to take from each source: the budget by weight, what exceeds a source's limit shared again."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[k % 3] for k, s in enumerate(sources)}
    left, open_, target = SHARE * sum(sizes.values()), set(sources), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= MOST * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: MOST * sizes[s] for s in full}
        left, open_ = left - sum(MOST * sizes[s] for s in full), open_ - full
    return target


def _docs(spark):
    # made up for the test: one text under two sources, repeated rows, nulls, clashing column names
    rows = [(k, "word " * (k % 13), ["b", "a", None, "c"][min(3, k % 7 // 2)], k, "x", "y") for k in range(300)]
    rows += [(5, "same text here", "a", 1, "x", "y"), (5, "same text here", "b", 2, "x", "y"), (None, None, "a", 3, "x", "y")]
    rows += [(6, "twice", "c", 4, "x", "y")] * 2
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, place long, moments string, size string")


def test_plan_takes_each_sources_share(spark):
    rows, docs = _docs(spark)
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    want = _targets(sizes)
    plan = mixing.plan_mix(docs, WEIGHTS, SHARE, MOST).collect()
    assert len(plan) == len(rows)
    taken = Counter()
    for r in plan:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken <= MOST * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_mixed_documents_keep_their_order_over_several_files(spark, scratch):
    rows, docs = _docs(spark)
    mixed = mixing.mix_documents(docs, WEIGHTS, SHARE, MOST)
    assert mixed.columns == docs.columns
    copies = Counter((r.doc_id, r.source, r.size) for r in mixing.plan_mix(docs, WEIGHTS, SHARE, MOST).collect()
                     for _ in range(r.copies))
    got = mixed.collect()
    assert Counter((r.doc_id, r.source, len((r.text or "").split())) for r in got) == copies
    parts = spark.createDataFrame([(k, "t" * (k % 50)) for k in range(500)], "k long, text string")
    parts.repartitionByRange(6, "k").sortWithinPartitions("k").write.option("maxRecordsPerFile", 30).parquet(f"{scratch}/sorted")
    back = spark.read.parquet(f"{scratch}/sorted")
    order = [r.k for r in back.select("k", mixing.written_position(back)).orderBy("position").collect()]
    assert order == list(range(500)) and len(back.inputFiles()) > 6


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_documents(docs, WEIGHTS, SHARE, MOST).count() == 0


def thue_morse(length):
    """A text and its complement whose polynomial hashes modulo 2 ** 64 agree in every base."""
    bits = [bin(k).count("1") % 2 for k in range(length)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_different_passages_with_colliding_sums_both_stay(spark):
    one, other = thue_morse(2048)
    docs = spark.createDataFrame([(1, one), (2, other), (3, one)], "doc_id long, text string")
    assert [r.text for r in repeats.remove_repeated_lines(docs).orderBy("doc_id").collect()] == [one, other, ""]
