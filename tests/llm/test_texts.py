"""Text operators against loop versions, on small rows made up for the test."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from remodel.llm import components as graph
from remodel.llm import identifiers, langid, mixing, neardup, repeats, shared, textbuf, toxicity
from remodel.llm.components import components

SCHEMA = "doc_id long, text string, source string, row long, key string, n_links long"


def _frame(spark, rows):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, s, 1, "k", 2) for i, t, s in rows], SCHEMA)


def _words(rng, n):
    return " ".join(rng.choice("red green blue one two six sun moon".split()) + str(rng.randint(0, 40)) for _ in range(n))


def test_repeated_lines(spark):
    a = "one\ntwo\nthree\nfour"
    rows = [(1, f"x\n{a}\ny", "s"), (2, f"{a}\nz", "s"), (3, "\n".join("r" * 6), "s"), (4, "one\ntwo", "s"),
            (5, None, None), (6, "", "s"), (7, "\n\n\n\n", "s"), (8, "\n\n\n\n", "s"), (None, f"q\n{a}", "s")]
    got = repeats.remove_repeated_lines(_frame(spark, rows))
    assert got.columns[:6] == ["doc_id", "text", "source", "row", "key", "n_links"]
    # the row without an id comes first, so it keeps the passage
    assert {r.doc_id: (r.text, r.lines_removed) for r in got.collect()} == {
        None: (f"q\n{a}", 0), 1: ("x\ny", 4), 2: ("z", 4), 3: ("r\nr\nr", 3), 4: ("one\ntwo", 0),
        5: (None, 0), 6: ("", 0), 7: ("\n\n\n\n", 0), 8: ("\n\n\n\n", 0)}
    assert repeats.remove_repeated_lines(_frame(spark, [])).count() == 0


def test_repeated_passages_within_lines(spark):
    rng = random.Random(5)
    said = [f"{_words(rng, 14)}." for _ in range(12)]
    line, plain = " ".join(said[:5]), _words(rng, 60)
    rows = [(1, f"top\n{line}\n{plain}", "s"), (2, f"{line}\nend", "s"), (3, f"a\n{plain}", "s"), (4, plain, "s"),
            (5, f"{said[6]} {' '.join(said[1:5])} {said[7]}", "s"), (6, f"J. R. R. {said[8]}", "s"),
            (7, f"J. R. R. {said[9]}", "s"), (8, "Few words. Here.", "s"), (9, "Few words. Here.", "s"),
            (10, "好。" * 2 + "山" * 90 + "。水。", "s"), (11, "火。" + "山" * 90 + "。土。", "s")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in repeats.remove_repeated_lines(_frame(spark, rows)).collect()}
    assert got == {k: (t, 0) for k, t, _ in rows} | {
        2: ("end", 1), 3: ("a", 1), 4: ("", 1), 5: (f"{said[6]} {said[7]}", 1), 9: ("", 1), 11: ("火。土。", 1)}


def _without_repeats(rows, long):
    """The same removal in plain loops, for texts whose lines hold no full stop and are shorter than ``long``."""
    seen, out = {}, {}
    for doc, text in sorted(rows):
        lines, gone = text.split("\n"), set()
        spans = [(a, a + 3) for a in range(len(lines) - 2)] or [(0, len(lines))]
        for a, b in spans:
            key = "\n".join(lines[a:b])
            assert len(key) < long
            if key not in seen:
                seen[key] = doc, b
            elif key.strip():
                gone |= set(range(max(a, seen[key][1]) if seen[key][0] == doc else a, b))
        out[doc] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


@pytest.mark.parametrize("frequent", [10_000, 20, 1])
def test_common_passages_are_removed_like_rare_ones(spark, monkeypatch, frequent):
    """Whether a passage is handled as a common one must not show in the result."""
    monkeypatch.setattr(shared, "FREQUENT", frequent)
    rng = random.Random(frequent)
    rows = [(k, "\n".join(rng.choice("abcd") * rng.randint(1, 2) for _ in range(rng.randint(1, 9)))) for k in range(150)]
    rows += [(200 + k, f"a{k}\nb\nb\nb\nc{k}") for k in range(100)]
    got = repeats.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == _without_repeats(rows, repeats.LONG)


@pytest.mark.parametrize("frequent", [10_000, 10, 1])
def test_components_with_a_hub(spark, monkeypatch, frequent):
    monkeypatch.setattr(graph, "FREQUENT", frequent)
    rng = random.Random(9)
    links = [(500, k) for k in range(501, 700)] + [(k, k + 1) for k in range(40)]
    links += [(rng.randint(1000, 1300), rng.randint(1000, 1300)) for _ in range(120)]
    rng.shuffle(links)
    want = {k: k for link in links for k in link if link[0] != link[1]}
    for _ in want:
        before = dict(want)
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
        if want == before:
            break
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def test_signatures_estimate_the_multiset_overlap():
    rng, errors = random.Random(2), []
    for _ in range(40):
        first = _words(rng, 150).split() * 2
        other = [w if rng.random() > 0.03 else "new" for w in first]
        s = next(textbuf.text_slices(pa.array([" ".join(first), " ".join(other)])))
        registers = neardup.signatures(s)
        a, b = (Counter(zip(*(w[k:] for k in range(5)))) for w in (first, other))
        errors.append((registers[0] == registers[1]).mean() - (a & b).total() / (a | b).total())
    assert abs(np.mean(errors)) < 0.02


def test_signing_takes_little_memory():
    rng = random.Random(3)
    texts = pa.array([_words(rng, 300) for _ in range(1000)])
    textbuf._powers.cache_clear()
    tracemalloc.start()
    try:
        signed = sum(len(neardup.signatures(s)) for s in textbuf.text_slices(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert signed == 1000
    assert peak < 64 << 20, peak


def test_near_duplicate_classes(spark):
    rng = random.Random(4)
    base = [_words(rng, 120) for _ in range(6)]
    rows = [(k, t, "s") for k, t in enumerate(base)]
    rows += [(10 + k, t + " and more", "s") for k, t in enumerate(base[:3])]
    rows += [(20 + k, base[0], "s") for k in range(5)]
    rows += [(30, None, "s"), (31, "", "s"), (32, "", "s"), (33, "few words", "s"), (34, "few words", "s")]
    got = {r.doc_id: r for r in neardup.near_duplicates(_frame(spark, rows)).collect()}
    want = {k: k for k in range(6)} | {10 + k: k for k in range(3)} | {20 + k: 0 for k in range(5)}
    want |= {30: 30, 31: 31, 32: 32, 33: 33, 34: 33}
    assert {k: r.class_id for k, r in got.items()} == want
    assert {k for k, r in got.items() if r.kept} == {k for k, c in want.items() if k == c}
    assert neardup.near_duplicates(_frame(spark, [])).count() == 0


def test_one_row_of_each_class_stays(spark):
    rng = random.Random(5)
    base = _words(rng, 120)
    other = _words(rng, 100)
    text = {"near copies without ids": [(None, base + " one"), (None, base + " two"), (None, base + " two")],
            "repeated row": [(3, "a repeated row"), (3, "a repeated row")],
            "one id, two near copies": [(4, other + " x"), (4, other + " y")]}
    alone = [(7, None), (7, None), (8, " "), (9, "other words")]
    docs = _frame(spark, [(k, t, "s") for rows in text.values() for k, t in rows] + [(k, t, "s") for k, t in alone])
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    left = Counter((r.doc_id, r.text) for r in kept)
    for name, rows in text.items():
        assert sum(left[row] for row in set(rows)) == 1, name
    assert sum(left[row] for row in set(alone)) == len(alone)


def test_every_link_of_a_large_bucket_is_found(spark, monkeypatch):
    """Texts of one bucket that form chains, dealt over blocks of four, with some of them grouped before."""
    monkeypatch.setattr(neardup, "BLOCK", 8)
    rng, texts = random.Random(8), []
    for _ in range(6):
        words = _words(rng, 100).split()
        for _ in range(7):
            words = words[6:] + _words(rng, 6).split()
            texts.append(" ".join(words))
    texts += ["alone " + _words(rng, 50) for _ in range(5)]
    members = spark.createDataFrame([(1, k, 0) for k in range(len(texts))], "key long, copy long, pivot long")
    groups = spark.createDataFrame([(k, 0) for k in range(7)], "node long, component long")
    rows = spark.createDataFrame(list(enumerate(texts)), "copy long, text string")
    links = neardup._leftover_links(members, groups, rows)
    got = {r.node: r.component for r in components(links).collect()}
    shingles = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    want = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if (shingles[i] & shingles[j]).total() >= 0.8 * (shingles[i] | shingles[j]).total():
                want = [want[i] if w == want[j] else w for w in want]
    # the first seven texts were connected before and need no further links
    assert [got.get(k, k) for k in range(7, len(texts))] == want[7:]
    assert len(set(want)) == 11


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(k, _words(rng, rng.randint(0, 30)), rng.choice(["a", "b", "c", "d", None])) for k in range(300)]
    rows += [(400, None, "a"), (401, "", "e"), (402, _words(rng, 4000), "b")]
    plan = mixing.plan_mix(_frame(spark, rows), (3, 1, 2), 1.5, 2).collect()
    assert len(plan) == len(rows)
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in plan:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"] and r.copies == len(r.moments)
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    mixed = mixing.mix_documents(_frame(spark, rows), (3, 1, 2), 1.5, 2).collect()
    assert Counter(r.doc_id for r in mixed) == Counter({r.doc_id: r.copies for r in plan if r.copies})
    assert mixing.plan_mix(_frame(spark, []), (3, 1, 2), 1.5, 2).count() == 0


def _luhn(digits):
    return sum(d - 9 * (d > 9) for d in (int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits)))) % 10 == 0


def _known(text):
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for rank, (kind, form) in enumerate(forms.items()):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_identifiers(spark):
    rng = random.Random(3)
    texts = ["a@b.com_x@c.com", "1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111 é 🙂 4111111111111111", "",
             "9" * 20000, "a" * 20000, None, "+1 (743) 555-3824 +1 2"]
    texts += ["".join(rng.choice("ab@.-+ 1259(é_%") for _ in range(80)) for _ in range(500)]
    texts += [f"dial +1 555 000 {2000 + k} x" for k in range(40)] + ["dial 1000-77 now"]
    rows = [(k, t, "s") for k, t in enumerate(texts)]
    got = identifiers.find_identifiers(_frame(spark, rows)).select(
        "doc_id", *(identifiers.spans_text(F.col(c)).alias(c) for c in ("seeds", "found"))).collect()
    assert {r.doc_id: r.seeds for r in got} == {k: _known(t or "") for k, t in enumerate(texts)}
    assert {r.doc_id: r.found for r in got if r.found}[len(texts) - 1] == "phone:5:12"
    assert identifiers.find_identifiers(_frame(spark, [])).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    made = [(k, _words(rng, 30) + (" grobnik" if k % 3 == 0 else "") + " end", "s") for k in range(400)]
    docs = _frame(spark, made + [(900, None, "s"), (901, "", "s")])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, label int")
    model = toxicity.fit(toxicity.labelled_texts(docs, labels))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 == 0) for k in range(300, 400))
    assert scores[900] == scores[901] and 0 <= scores[900] < 0.5
    nothing = toxicity.fit(toxicity.labelled_texts(docs, labels.limit(0)))
    assert toxicity.score_documents(docs.limit(0), nothing).count() == 0


def test_grams_are_runs_of_characters():
    texts = ["Ünïcode ŽLUŤ", "", None, "žluť", "abc", "山水火土金", "\U0001f642" * 5]
    s = next(textbuf.text_slices(pa.array(texts)))
    every = toxicity.gram_buckets(s, np.ones(1 << toxicity.BUCKET_BITS, bool))
    grams = [{t.lower()[a:a + n] for n in toxicity.SIZES for a in range(len(t) - n + 1)} for t in (x or "" for x in texts)]
    assert np.bincount(every >> toxicity.BUCKET_BITS, minlength=len(texts)).tolist() == [len(g) for g in grams]
    only = every[every >> toxicity.BUCKET_BITS == 3] & (1 << toxicity.BUCKET_BITS) - 1
    assert len(only) == 1 and only[0] in every[every >> toxicity.BUCKET_BITS == 0]


def test_language_on_held_out_texts(spark):
    rng = random.Random(7)
    made = {"xx": "bado kimu sare", "yy": "štrk vlčí prst"}
    rows = [(k, " ".join(rng.choice(made[lang].split()) for _ in range(rng.randint(5, 200))), lang)
            for k in range(200) for lang in [rng.choice(list(made))]]
    docs = _frame(spark, rows + [(900, None, "xx"), (901, "12 !", "xx")])
    network = langid.fit(docs.where("doc_id < 150").select("text", F.col("source").alias("lang")))
    got = {r.doc_id: (r.lang_pred, r.score) for r in langid.identify(docs, network).collect()}
    right = sum(got[k][0] == lang for k, _, lang in rows if k >= 150)
    assert right >= 48 and got[900] == got[901] == ("und", 0.0)
    assert langid.fit(docs.limit(0).select("text", F.col("source").alias("lang"))) is None


def test_windows_cover_whole_texts_in_pieces(monkeypatch):
    monkeypatch.setattr(langid, "PIECE", 3)
    texts = ["a" * 1000, "", "b" * 256, "c" * 257, "d" * 3000]
    s = next(textbuf.text_slices(pa.array(texts)))
    got = [b""] * len(texts)
    for rows, doc in langid.windows(s):
        assert len(rows) <= 3
        for row, k in zip(rows, doc):
            got[k] += bytes(row[row != langid.PADDING].astype(np.uint8))
    assert [g.decode() for g in got] == texts
    few = np.concatenate([doc for _, doc in langid.windows(s, 2)])
    assert np.bincount(few).tolist() == [2, 0, 1, 2, 2]


def test_without_labels_no_document_is_rejected(spark, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = _frame(spark, [(1, "some words", "s"), (2, None, "s")])
    assert corpus_pipeline.reject_toxic(spark, docs, scratch).count() == 2


def test_training_texts_are_distinct_and_of_every_language(spark):
    rows = [("same text", lang) for lang in ("xx", "yy") for _ in range(50)] + [(f"text {k}", "yy") for k in range(400)]
    got = [(r.lang, r.text) for r in langid.training_texts(spark.createDataFrame(rows, "text string, lang string"), 5)
           .collect()]
    assert len(set(got)) == len(got) and Counter(lang for lang, _ in got) == {"xx": 1, "yy": 5}
