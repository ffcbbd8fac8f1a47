"""Whole mappings: sequential semantics, previews, publishing, resuming, streaming."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

import brute
from remodel.actions import Mapping
from remodel.functions import values as V
from remodel.jobs import document_jobs
from remodel.plans import document_migration as dm
from remodel.plans import entity_migration as em
from remodel.plans import mappings
from remodel.sources import snapshots


def _mapping(root, mapping_id):
    row = next(r for r in brute.table(root, "mapping_files") if r["mapping_id"] == mapping_id)
    return Mapping.from_json(row["body"], row["system_type"])


def sequential_entities(root, mapping, ents=None, props=None):
    """Apply a mapping to Python lists, one action after another."""
    ents = brute.table(root, "entities") if ents is None else [dict(e) for e in ents]
    props = brute.table(root, "ci_properties") if props is None else [dict(p) for p in props]
    report = []
    for a in mapping.actions:
        p = a.properties
        if (a.type, a.action) == ("ci", "update"):
            hit = [e for e in ents if e["ci_type"] == p["oldValue"]]
            for e in hit:
                e["ci_type"] = p["newValue"]
            report.append((a.step, "entities", len(hit)))
        elif (a.type, a.action) == ("ci", "copy"):
            start = max((e["id"] for e in ents), default=-1) + 1
            src = sorted((e for e in ents if e["ci_type"] == p["oldValue"]), key=lambda e: e["id"])
            for i, e in enumerate(src):
                ents.append(dict(e, id=start + i, ci_type=p["newValue"], name=e["name"] + p["newNameSuffix"],
                                 path=e["path"] + p["newNameSuffix"]))
            report.append((a.step, "entities", len(src)))
        elif (a.type, a.action) == ("ci", "delete"):
            gone = {e["id"] for e in ents if e["ci_type"] == p["ciName"]}
            n_props = sum(1 for r in props if r["ci_id"] in gone)
            props = [r for r in props if r["ci_id"] not in gone]
            ents = [e for e in ents if e["id"] not in gone]
            report += [(a.step, "ci_properties", n_props), (a.step, "entities", len(gone))]
        elif (a.type, a.action) == ("ci_property", "create"):
            column, value = V.property_constant(p)
            start = max((r["id"] for r in props), default=-1) + 1
            targets = sorted(e["id"] for e in ents if e["ci_type"] == p["ciName"])
            for i, cid in enumerate(targets):
                row = {"id": start + i, "ci_id": cid, "name": p["propertyName"], "string_value": None,
                       "boolean_value": None, "integer_value": None, "date_value": None}
                row[column] = value
                props.append(row)
            report.append((a.step, "ci_properties", len(targets)))
        else:
            ids = {e["id"] for e in ents if e["ci_type"] == p["ciName"]}
            if a.action == "update":
                hit = [r for r in props if r["ci_id"] in ids and r["name"] == p["oldValue"]]
                for r in hit:
                    r["name"] = p["newValue"]
                report.append((a.step, "ci_properties", len(hit)))
            else:
                keep = [r for r in props if not (r["ci_id"] in ids and r["name"] == p["propertyName"])]
                report.append((a.step, "ci_properties", len(props) - len(keep)))
                props = keep
    return ents, props, report


def _tables(spark, root):
    return (spark.read.parquet(f"{root}/entities.parquet"),
            spark.read.parquet(f"{root}/ci_properties.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_mapping_matches_sequential(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    mapping = _mapping(root, 102)
    ents, props, report = sequential_entities(root, mapping)
    e, p = _tables(spark, root)
    run = em.run_entity_mapping(e, p, mapping)
    assert sorted((s, t, n) for s, t, n, _m in run.report) == sorted(report)
    got_e = sorted(tuple(r) for r in run.entities.select("id", "ci_type", "name", "path", "parent_id").collect())
    want_e = sorted((x["id"], x["ci_type"], x["name"], x["path"], x["parent_id"]) for x in ents)
    assert got_e == want_e
    cols = ["id", "ci_id", "name", "string_value", "boolean_value", "integer_value", "date_value"]
    got_p = sorted((tuple(r) for r in run.properties.select(*cols).collect()), key=repr)
    want_p = sorted((tuple(x[c] for c in cols) for x in props), key=repr)
    assert got_p == want_p


def test_preview_counts_unchanged_data(spark, sf):
    mapping = _mapping(sf, 102)
    e, p = _tables(spark, sf)
    got = {r["step"]: r["rows"] for r in em.preview_entity_mapping(e, p, mapping).collect()}
    ents = brute.table(sf, "entities")
    props = brute.table(sf, "ci_properties")
    owner = {x["id"]: x["ci_type"] for x in ents}
    for a in mapping.actions:
        q = a.properties
        if a.type == "ci" or a.action == "create":
            t = q.get("oldValue") if a.action in ("update", "copy") and a.type == "ci" else q.get("ciName")
            want = sum(1 for x in ents if x["ci_type"] == t)
        else:
            name = q["oldValue"] if a.action == "update" else q["propertyName"]
            want = sum(1 for r in props if r["name"] == name and owner.get(r["ci_id"]) == q["ciName"])
        assert got[a.step] == want, a


def test_preview_accuracy_chain(spark, sf):
    from remodel.jobs import entity_jobs
    rows = {r["step"]: r for r in entity_jobs.preview_accuracy(spark, sf).collect()}
    ents = brute.table(sf, "entities")
    mapping = _mapping(sf, 104)
    types = [x["ci_type"] for x in ents]
    for a in mapping.actions:
        old, new = a.properties["oldValue"], a.properties["newValue"]
        assert rows[a.step]["preview_rows"] == sum(1 for x in ents if x["ci_type"] == old)
        assert rows[a.step]["applied_rows"] == sum(1 for t in types if t == old)
        types = [new if t == old else t for t in types]


def test_snapshot_is_complete_or_absent(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    folder = os.path.join(scratch, "snap")
    snapshots.write_snapshot({"t": df}, folder)
    assert snapshots.is_complete(spark, folder)
    with pytest.raises(FileExistsError):
        snapshots.write_snapshot({"t": df}, folder)
    assert snapshots.read_snapshot(spark, folder)["t"].count() == 1
    partial = os.path.join(scratch, "partial")
    df.write.parquet(os.path.join(partial, "t"))
    with pytest.raises(FileNotFoundError):
        snapshots.read_snapshot(spark, partial)


def test_resume_after_interruption(spark, sf, scratch):
    e, p = _tables(spark, sf)
    mapping = _mapping(sf, 101)
    run_folder = os.path.join(scratch, "run")
    # An earlier attempt wrote one table and stopped before its marker.
    e.limit(5).write.parquet(os.path.join(run_folder, "attempt-interrupted", "entities"))
    calls = []

    def build():
        calls.append(1)
        r = em.run_entity_mapping(e, p, mapping)
        return {"entities": r.entities, "ci_properties": r.properties}

    first = snapshots.run_resumable(spark, run_folder, build)
    again = snapshots.run_resumable(spark, run_folder, build)
    assert len(calls) == 1
    assert first["entities"].count() == e.count() == again["entities"].count()
    assert first["entities"].select("id").distinct().count() == e.count()
    expected = {r["id"]: r["ci_type"] for r in em.run_entity_mapping(e, p, mapping).entities.collect()}
    assert {r["id"]: r["ci_type"] for r in again["entities"].collect()} == expected


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id bigint, ci_type string")
    delta = spark.createDataFrame([(2, "x"), (3, "y")], "id bigint, ci_type string")
    once = snapshots.merge_by_key(target, delta, "id")
    twice = snapshots.merge_by_key(once, delta, "id")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == \
        [(1, "a"), (2, "x"), (3, "y")]


def test_rename_chain_lookup(spark, sf):
    from remodel.operators.entities import compose_renames
    mapping = _mapping(sf, 104)
    pairs = [(a.arg("oldValue"), a.arg("newValue")) for a in mapping.actions]
    final = compose_renames(pairs)
    named = {t for pr in pairs for t in pr}
    got = {r["from_type"]: r["to_type"] for r in
           mappings.rename_lookup(spark.read.parquet(f"{sf}/mapping_files.parquet"), 104).collect()}
    assert got == {t: final.get(t, t) for t in named}


def test_document_publish_gate(spark, sf, scratch):
    mapping = _mapping(sf, 201)
    tables = {n: spark.read.parquet(f"{sf}/{n}.parquet") for n in
              ("configurations", "release_docs", "task_index", "task_backups", "archive_releases",
               "archive_task_index")}
    run = dm.run_document_mapping(tables, mapping, materialize=True)
    folder = os.path.join(scratch, "docs")
    has_rejects = not run.rejected_documents().isEmpty()
    published = dm.publish_document_mapping(run, folder)
    assert published == (not has_rejects)
    assert snapshots.is_complete(spark, folder) == published


@pytest.mark.parametrize("checked_first", [False, True])
def test_document_publish_when_clean(spark, scratch, checked_first):
    import zlib
    # A release made up for the test.
    release = {"id": "R1", "phases": [{"tasks": [
        {"id": "T1", "pythonScript": {"type": "a.Old", "n": 1.50, "big": 123456789012345678901234567890}},
        {"id": "T2", "pythonScript": {"type": "b.Other"}},
        {"id": "G", "type": "rel.ParallelGroup", "tasks": [{"id": "N1", "pythonScript": {"type": "a.Old"}}]}]}]}
    text = json.dumps(release).replace("1.5", "1.50")
    docs = spark.createDataFrame([(1, zlib.compress(text.encode())), (2, None)], "ci_uid bigint, content binary")
    idx = spark.createDataFrame([(1, "T1", 1, "a.Old"), (2, "X", 2, "z.Z"), (3, "N1", 1, "a.Old")],
                                "task_uid bigint, task_id string, release_uid bigint, task_type string")
    empty_cfg = spark.createDataFrame([], "ci_uid bigint, ci_type string, content binary")
    backups = spark.createDataFrame([], "task_id string, ci_uid bigint, content binary")
    arch = spark.createDataFrame([], "releaseid string, releasejson binary")
    aidx = spark.createDataFrame([], "releaseid string, task_id string, tasktype string")
    mapping = Mapping.from_json({"systemType": "release", "actions": [
        {"type": "task", "action": "update",
         "properties": {"oldValue": "a.Old", "newValue": "a.New", "taskParentType": "pythonScript"}}]})
    tables = {"configurations": empty_cfg, "release_docs": docs, "task_index": idx, "task_backups": backups,
              "archive_releases": arch, "archive_task_index": aidx}
    run = dm.run_document_mapping(tables, mapping, materialize=checked_first, content=not checked_first)
    folder = os.path.join(scratch, "clean")
    assert dm.publish_document_mapping(run, folder, tables if checked_first else None)
    out = snapshots.read_snapshot(spark, folder)
    assert {r.tbl: r.rows_affected for r in out["report"].collect()} == {
        "release_docs": 1, "task_backups": 0, "archive_releases": 0, "task_index": 2, "archive_task_index": 0}
    rel = {r["ci_uid"]: r["content"] for r in out["release_docs"].collect()}
    assert rel[2] is None
    assert zlib.decompress(rel[1]).decode() == (
        '{"id":"R1","phases":[{"tasks":[{"id":"T1","pythonScript":{"n":1.50,'
        '"big":123456789012345678901234567890,"type":"a.New"}},'
        '{"id":"T2","pythonScript":{"type":"b.Other"}},'
        '{"id":"G","type":"rel.ParallelGroup","tasks":[{"id":"N1","pythonScript":{"type":"a.Old"}}]}]}]}')
    # The nested task keeps its type in the document while its index row is retyped.
    assert {r["task_id"]: r["task_type"] for r in out["task_index"].collect()} == \
        {"T1": "a.New", "X": "z.Z", "N1": "a.New"}


def _random_case(rng):
    # Items, properties and a mapping made up for the test.
    types = ["A", "B", "C", "D"]
    names = ["p", "q", "r"]
    ents = []
    for i, eid in enumerate(rng.sample(range(1, 60), 14)):
        t = rng.choice(types + [None, "Z"])
        ents.append({"id": eid, "ci_type": t, "name": f"n{eid}", "parent_id": None, "token": "t",
                     "created_at": dt.datetime(2024, 1, 1), "created_by": "u", "modified_at": None,
                     "modified_by": None, "path": f"/x/{eid}", "secured_ci": None})
    ids = [e["id"] for e in ents] + [999]
    props = []
    for pid in rng.sample(range(100, 200), 20):
        props.append({"id": pid, "ci_id": rng.choice(ids), "name": rng.choice(names + ["other"]),
                      "string_value": "v", "boolean_value": None, "integer_value": None, "date_value": None})
    actions = []
    for _ in range(rng.randint(3, 8)):
        kind = rng.choice(["update", "copy", "delete", "create", "pupdate", "pdelete"])
        a, b = rng.choice(types), rng.choice(types)
        if kind == "update":
            actions.append({"type": "ci", "action": "update", "properties": {"oldValue": a, "newValue": b}})
        elif kind == "copy":
            actions.append({"type": "ci", "action": "copy",
                            "properties": {"oldValue": a, "newValue": b, "newNameSuffix": "-c"}})
        elif kind == "delete":
            actions.append({"type": "ci", "action": "delete", "properties": {"ciName": a}})
        elif kind == "create":
            actions.append({"type": "ci_property", "action": "create",
                            "properties": {"ciName": a, "propertyName": rng.choice(names),
                                           "string_value": "s"}})
        elif kind == "pupdate":
            actions.append({"type": "ci_property", "action": "update",
                            "properties": {"ciName": a, "oldValue": rng.choice(names),
                                           "newValue": rng.choice(names)}})
        else:
            actions.append({"type": "ci_property", "action": "delete",
                            "properties": {"ciName": a, "propertyName": rng.choice(names)}})
    return ents, props, Mapping.from_json({"systemType": "deploy", "actions": actions})


@pytest.mark.parametrize("seed", range(16))
def test_random_mappings_match_sequential(spark, seed):
    import random
    from remodel.sources.tables import SCHEMAS
    ents, props, mapping = _random_case(random.Random(seed))
    e = spark.createDataFrame([tuple(x[f.name] for f in SCHEMAS["entities"].fields) for x in ents],
                              SCHEMAS["entities"])
    p = spark.createDataFrame([tuple(x[f.name] for f in SCHEMAS["ci_properties"].fields) for x in props],
                              SCHEMAS["ci_properties"])
    want_e, want_p, report = sequential_entities(None, mapping, ents, props)
    run = em.run_entity_mapping(e, p, mapping, materialize=seed % 2 == 0)
    assert sorted((s, t, n) for s, t, n, _m in run.report) == sorted(report)
    got_e = sorted(tuple(r) for r in run.entities.select("id", "ci_type", "name", "path").collect())
    assert got_e == sorted((x["id"], x["ci_type"], x["name"], x["path"]) for x in want_e)
    got_p = sorted(tuple(r) for r in run.properties.select("id", "ci_id", "name", "string_value").collect())
    assert got_p == sorted((x["id"], x["ci_id"], x["name"], x["string_value"]) for x in want_p)


def test_document_report_matches_sequential(spark, sf):
    from remodel.plans.migration import apply_migration
    mapping = _mapping(sf, 201)
    tables = {n: spark.read.parquet(f"{sf}/{n}.parquet") for n in
              ("configurations", "release_docs", "task_index", "task_backups", "archive_releases",
               "archive_task_index")}
    result = apply_migration(tables, mapping, materialize=False)
    got = {(r["step"], r["tbl"]): r["rows_affected"] for r in result.report.collect()}
    actions = [(a.step, a.arg("oldValue"), a.arg("newValue"), list(a.edits))
               for a in mapping.actions if a.type == "task"]
    objects, rejected = brute.sequential_tasks(sf, actions)
    bad = {u for u, _ in rejected}
    per_step = {}
    for (u, _p, _t, _tid), infos in objects.items():
        for i in infos:
            if not i[5] and u not in bad:
                per_step.setdefault(i[0], set()).add(u)
    for step, _old, _new, _e in actions:
        assert got.get((step, "release_docs"), 0) == len(per_step.get(step, ())), step
    index = [r["task_type"] for r in brute.table(sf, "task_index")]
    for step, old, new, _e in actions:
        assert got.get((step, "task_index"), 0) == sum(1 for t in index if t == old)
        index = [new if t == old else t for t in index]
    # as in the other tables, documents that cannot be opened are not counted
    configs = [r["ci_type"] for r in brute.table(sf, "configurations") if brute.open_doc(r["content"])[1] is None]
    for a in mapping.actions:
        if a.type == "ci":
            n = sum(1 for t in configs if t == a.arg("oldValue"))
            assert got.get((a.step, "configurations"), 0) == n
            configs = [a.arg("newValue") if t == a.arg("oldValue") else t for t in configs]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edit_warnings_all_tables(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    mapping = _mapping(root, 201)
    actions = [(a.step, a.arg("oldValue"), a.arg("newValue"), list(a.edits))
               for a in mapping.actions if a.type == "task"]
    got = sorted(tuple(r) for r in document_jobs.edit_warnings(spark, root).collect())
    want = []
    # Live and archive: sequential runs with their own index.
    index = [[r["release_uid"], r["task_type"]] for r in brute.table(root, "task_index")]
    aindex = [[r["releaseid"], r["tasktype"]] for r in brute.table(root, "archive_task_index")]
    live = {r["ci_uid"]: brute.open_doc(r["content"]) for r in brute.table(root, "release_docs")}
    arch = {r["releaseid"]: brute.open_doc(r["releasejson"], False) for r in brute.table(root, "archive_releases")}
    backups = [(r, brute.open_doc(r["content"])) for r in brute.table(root, "task_backups")]
    for step, old, new, edits in actions:
        sel = {u for u, t in index if t == old}
        asel = {u for u, t in aindex if t == old}
        for tbl, docs, chosen in (("release_docs", live, sel), ("archive_releases", arch, asel)):
            for key in chosen:
                doc, err = docs.get(key, (None, "missing"))
                if err:
                    continue
                tasks, _bad = brute.first_level(doc)
                for _p, _t, task, ps in tasks:
                    if isinstance(ps, dict) and ps.get("type") == old:
                        edited, warns = brute.apply_edits(ps, new, edits)
                        if edited is not None:
                            task["pythonScript"] = edited
                        for pos, field, reason in warns:
                            want.append((tbl, str(key), task.get("id"), step, pos, field, reason))
        for r, (doc, err) in backups:
            if err or r["ci_uid"] not in sel:
                continue
            ps = doc.get("pythonScript")
            if isinstance(ps, dict) and ps.get("type") == old:
                edited, warns = brute.apply_edits(ps, new, edits)
                if edited is not None:
                    doc["pythonScript"] = edited
                for pos, field, reason in warns:
                    want.append(("task_backups", str(r["ci_uid"]), doc.get("id"), step, pos, field, reason))
        for row in index:
            if row[1] == old:
                row[1] = new
        for row in aindex:
            if row[1] == old:
                row[1] = new
    assert got == sorted(want)


def _random_releases(rng):
    # Made-up releases, index and task actions for the test.
    types = ["t.A", "t.B", "t.C", "t.D"]
    docs, index = [], []
    for uid in range(1, 13):
        phases = []
        for p in range(rng.randint(0, 2)):
            tasks = []
            for t in range(rng.randint(0, 4)):
                tid = f"R{uid}/P{p}/T{t}"
                script = {"type": rng.choice(types), "n": rng.choice([1, "2", " x ", [3], None, 1.5])}
                if rng.random() < 0.5:
                    script["labels"] = rng.choice(["a", "", ["b"], 7])
                tasks.append({"id": tid, "type": "rel.Script", "pythonScript": script})
                if rng.random() < 0.9:
                    index.append((len(index) + 1, tid, uid, script["type"]))
            phases.append({"tasks": tasks})
        docs.append((uid, json.dumps({"id": uid, "phases": phases}).encode()))
    index.append((len(index) + 1, "ghost", 99, "t.A"))
    edits_pool = [
        {"action": "create", "properties": {"name": "m", "value": "1", "valueDataType": "integer_value"}},
        {"action": "delete", "properties": {"name": "n"}},
        {"action": "updateName", "properties": {"name": "n", "newName": "k", "valueDataType": "string_value"}},
        {"action": "updateValue", "properties": {"name": "labels", "newValue": " ",
                                                 "valueDataType": "list_of_string_value"}},
        {"action": "updateKind", "properties": {"name": "labels", "oldKindType": "string_value",
                                                "newKindType": "list_of_string_value"}},
    ]
    actions = []
    for _ in range(rng.randint(2, 5)):
        actions.append({"type": "task", "action": "update",
                        "properties": {"taskParentType": "pythonScript", "oldValue": rng.choice(types),
                                       "newValue": rng.choice(types)},
                        "contentActions": rng.sample(edits_pool, rng.randint(0, 3))})
    return docs, index, Mapping.from_json({"systemType": "release", "actions": actions})


@pytest.mark.parametrize("seed", range(8))
def test_fused_documents_equal_sequential(spark, scratch, seed):
    import random
    import zlib
    docs, index, mapping = _random_releases(random.Random(seed))
    root = os.path.join(scratch, "export")
    spark.createDataFrame([(u, zlib.compress(b)) for u, b in docs], "ci_uid bigint, content binary") \
        .write.parquet(f"{root}/release_docs.parquet")
    spark.createDataFrame(index, "task_uid bigint, task_id string, release_uid bigint, task_type string") \
        .write.parquet(f"{root}/task_index.parquet")
    final = {}
    actions = [(a.step, a.arg("oldValue"), a.arg("newValue"), list(a.edits)) for a in mapping.actions]
    _objects, rejected = brute.sequential_tasks(root, actions, docs_out=final)
    tables = {"release_docs": spark.read.parquet(f"{root}/release_docs.parquet"),
              "task_index": spark.read.parquet(f"{root}/task_index.parquet"),
              "configurations": spark.createDataFrame([], "ci_uid bigint, ci_type string, content binary"),
              "task_backups": spark.createDataFrame([], "task_id string, ci_uid bigint, content binary"),
              "archive_releases": spark.createDataFrame([], "releaseid string, releasejson binary"),
              "archive_task_index": spark.createDataFrame([], "releaseid string, task_id string, tasktype string")}
    run = dm.run_document_mapping(tables, mapping)
    got = {r["ci_uid"]: r["content"] for r in run.tables()["release_docs"].collect()}
    bad = {u for u, _ in rejected}
    for uid, blob in docs:
        if uid in bad:
            continue
        doc = json.loads(zlib.decompress(got[uid]), parse_float=lambda s: ("num", s))
        want = final.get(uid, json.loads(blob, parse_float=lambda s: ("num", s)))
        # Same JSON value with the same key order everywhere.
        assert json.dumps(doc) == json.dumps(want), uid
    assert {(int(k), s) for t, k, s in map(tuple, run.rejected_documents().collect())} == rejected


def test_single_action_preview_equals_applied(spark, sf):
    e, p = _tables(spark, sf)
    mapping = _mapping(sf, 102)
    for act in mapping.actions:
        alone = Mapping("deploy", None, (act.__class__(1, 1, act.type, act.action, act.properties,
                                                        act.message, act.edits),))
        preview = {r["step"]: r["rows"] for r in em.preview_entity_mapping(e, p, alone).collect()}
        report = em.run_entity_mapping(e, p, alone, materialize=False).report
        # A delete changes two tables; its preview counts the items.
        applied = [n for _s, t, n, _m in report if t == "entities" or act.type == "ci_property"]
        if act.type == "ci_property" and act.action == "create":
            applied = [n for _s, t, n, _m in report]
        assert preview[1] == applied[-1], act


def test_unselected_documents_keep_their_bytes(spark, sf):
    mapping = _mapping(sf, 201)
    tables = {n: spark.read.parquet(f"{sf}/{n}.parquet") for n in
              ("configurations", "release_docs", "task_index", "task_backups", "archive_releases",
               "archive_task_index")}
    run = dm.run_document_mapping(tables, mapping)
    out = run.tables()
    for name, keys, blob in (("release_docs", ["ci_uid"], "content"),
                             ("task_backups", ["task_id", "ci_uid"], "content"),
                             ("archive_releases", ["releaseid"], "releasejson"),
                             ("configurations", ["ci_uid"], "content")):
        # Every row the run did not change is published with its stored bytes.
        from remodel.operators.documents import rewritten_content
        unchanged = rewritten_content(getattr(run, name).filter(~F.col("r.changed")), blob)
        assert unchanged.select(*keys, blob).exceptAll(tables[name].select(*keys, blob)).count() == 0, name
        changed = rewritten_content(getattr(run, name).filter(F.col("r.changed")), blob)
        assert changed.select(*keys, blob).exceptAll(tables[name].select(*keys, blob)).count() == \
            changed.count(), name
        assert out[name].count() == tables[name].count(), name
