"""Benchmark passages in documents, against a search word by word."""

import random
import re

from remodel.llm import overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item, body in items:
        body = _words(body)
        size = min(len(body), 10)
        windows = {tuple(body[k:k + size]) for k in range(len(body) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if size and tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(item)
    return len(words), sorted(found), len(hit)


def test_overlap_equals_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["a", "b", "the", "É", "x1", "字", "word"]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    # made up for the test: short and long items, one twice under two ids, one id twice, texts without words
    items = [(k, rng.choice([" ", ", ", "\n"]).join(draw(n))) for k, n in enumerate([1, 2, 3, 5, 9, 10, 11, 30, 30, 60])]
    items += [(20, items[7][1].upper()), (21, "unseen words only"), (21, items[8][1]), (22, ""), (23, None), (24, "!?")]
    texts = [None, "", "...", "a", "The THE the"]
    for _ in range(150):
        body = draw(rng.randint(0, 80))
        if rng.random() < 0.5:
            words = _words(rng.choice(items[5:10])[1])
            cut = rng.randint(0, len(words))
            at = rng.randint(0, len(body))
            body[at:at] = words[cut:cut + rng.randint(8, 40)]
        texts.append(rng.choice([" ", "-", ". "]).join(body))
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, overlap string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for limit in (overlap.BLOCK_BYTES, 200):  # one index file, and several
        monkeypatch.setattr(overlap, "BLOCK_BYTES", limit)
        monkeypatch.setattr(overlap, "PAIRS", 50)
        got = overlap.find_benchmark_overlap(docs.repartition(3), table).select(
            "doc_id", "overlap.*", overlap.covered_words().alias("hit")).collect()
        assert len(got) == len(texts)
        for r in got:
            assert (r.n_words, r["items"], r.hit) == _expected(texts[r.doc_id], items), texts[r.doc_id]


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    row = overlap.find_benchmark_overlap(docs, none).first()
    assert (row.overlap.n_words, row.overlap["items"], row.overlap.spans) == (2, [], [])
    some = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert overlap.find_benchmark_overlap(docs.limit(0), some).count() == 0
