"""The ready-made jobs over a small export folder made up for the test."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from remodel.llm import jobs


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    """Two languages, toxic texts marked by a few words, copies, a long repeated passage and odd rows."""
    root, rng = str(tmp_path_factory.mktemp("export")), random.Random(2)
    words = {"xx": ["lorem", "ipsum", "dolor", "amet", "sed"], "yy": ["žluť", "kůň", "ďábel", "ódy", "příliš"]}
    passage = " ".join(rng.choice(words["xx"]) for _ in range(70)) + "."
    rows, labels = [], []
    for k in range(600):
        lang = "xx" if k % 2 else "yy"
        text = [rng.choice(words[lang]) for _ in range(rng.randint(20, 60))]
        toxic = k % 5 == 1
        if toxic:
            text[3:3] = ["grubble", "snarfing", "grubble"]  # stands for abuse
        rows.append((k, " ".join(text) + (f"\n{passage}" if k in (100, 300) else ""), lang, f"s{k % 3}"))
        labels.append((k, int(toxic)))
    rows += [(1000, rows[7][1], "xx", "s0"), (1001, None, None, None), (1002, "", "xx", "s1"), (1003, "12 !?", "yy", "s1")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    vectors = np.random.default_rng(1).normal(size=(300, 6))
    vectors[200:] = vectors[:100] * 1.5
    spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + [(400, None), (500, [float("nan")] * 6)],
                          "vec_id long, embedding array<double>").write.parquet(f"{root}/embeddings.parquet")
    return root, {r[0]: r for r in rows}, vectors


def _held_out(k, parts, rest):
    return zlib.crc32(str(k).encode()) % parts == rest


def test_toxicity_and_language_of_held_out_texts(spark, export):
    root, docs, _ = export
    got = {r.doc_id: r for r in jobs.score_toxicity(spark, root).collect()}
    assert got.keys() == docs.keys() and all(r.held_out == _held_out(k, 5, 0) for k, r in got.items())
    assert all(r.predicted == (r.score >= 0.5) == (k % 5 == 1) for k, r in got.items() if k < 600)
    got = {r.doc_id: r for r in jobs.predict_languages(spark, root).collect()}
    assert all(r.held_out == _held_out(k, 4, 2) for k, r in got.items())
    assert all(r.lang_pred == docs[k][2] for k, r in got.items() if k < 600)
    assert [got[k].lang_pred for k in (1001, 1002, 1003)] == ["und"] * 3


def test_token_digests(spark, export, tokenizers_dir):
    root, docs, _ = export
    library = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    for r in jobs.tokenize_round_trip(spark, root).collect():
        text = docs[r.doc_id][1] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest())
    library, start = Tokenizer.from_file(f"{tokenizers_dir}/word_bpe_49k.json"), 0
    for r in jobs.write_token_shards(spark, root).orderBy("doc_id").collect():
        ids = [*library.encode(docs[r.doc_id][1] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_copies_passages_and_overlap(spark, export):
    root, docs, _ = export
    classes = {r.doc_id: r.class_id for r in jobs.find_near_duplicates(spark, root).collect()}
    assert classes.keys() == docs.keys() and classes[1000] == classes[7] == 7
    short = {r.doc_id: r.text for r in jobs.remove_repeated_passages(spark, root).collect()}
    assert short[100] == docs[100][1] and short[300] == docs[300][1].split("\n")[0] and short[1000] == ""
    found = {r.doc_id: r for r in jobs.find_benchmark_passages(spark, root).collect()}
    assert {k for k, r in found.items() if r.contaminated} == {100, 300}
    assert found[100].n_hit == 70 and found[100].items_sha256 == sha256(b"1").hexdigest()


def test_mix_and_vectors(spark, export):
    root, docs, vectors = export
    mixed = {r.doc_id: r for r in jobs.mix_sources(spark, root).collect()}
    assert all(r.size == len((docs[k][1] or "").split()) >= r.taken / 2 for k, r in mixed.items())
    whole = np.floor(1024 * vectors).astype(np.int64)
    want = []
    for q in (0, 100, 200):
        score = whole @ whole[q]
        order = sorted((k for k in range(300) if k != q), key=lambda k: (-score[k], k))[:10]
        want += [(q, rank, k, score[k]) for rank, k in enumerate(order, 1)]
    assert sorted(map(tuple, jobs.search_products(spark, root).collect())) == want
    links = {r.vec_id: r for r in jobs.link_vectors(spark, root).collect()}
    assert all(links[k].n_links >= 1 and links[k].component_id == links[k + 200].component_id for k in range(100))
    assert not links[400].n_links and not links[500].n_links
