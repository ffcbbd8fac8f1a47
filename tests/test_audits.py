"""Remaining jobs against loop-based versions over the whole tables."""

import json
import re
from collections import Counter, defaultdict

import pytest

import brute
from remodel.jobs import audit_jobs, document_jobs, entity_jobs

FOLDERS = ["sf0.01", "odd"]


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols))
                   for r in df.collect()), key=repr)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float, tuple)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _renames(root, mapping_id):
    row = next(r for r in brute.table(root, "mapping_files") if r["mapping_id"] == mapping_id)
    acts = list(enumerate(json.loads(row["body"])["actions"], start=1))
    acts.sort(key=lambda pa: pa[1].get("order", pa[0]))
    return [(a["properties"]["oldValue"], a["properties"]["newValue"]) for _, a in acts
            if a["type"] == "ci" and a["action"] == "update"]


def _final(t, pairs):
    for old, new in pairs:
        if t == old:
            t = new
    return t


@pytest.mark.parametrize("folder", FOLDERS)
def test_remap_extract_merge_verify(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    pairs = _renames(root, 101)
    ents = brute.table(root, "entities")
    final = {e["id"]: _final(e["ci_type"], pairs) for e in ents}
    assert dict(_rows(entity_jobs.remap_types(spark, root))) == final
    changed = sorted((e["id"], e["ci_type"], final[e["id"]]) for e in ents
                     if e["ci_type"] is not None and e["ci_type"] != final[e["id"]])
    assert _rows(entity_jobs.extract_changed_rows(spark, root)) == changed
    assert dict(_rows(entity_jobs.merge_changes(spark, root))) == final
    got = _rows(entity_jobs.verify_migration(spark, root))
    want = []
    for step, (old, new) in enumerate(pairs, start=1):
        before = sum(1 for e in ents if e["ci_type"] == old)
        remaining = sum(1 for t in final.values() if t == old)
        want.append((step, old, new, before, remaining, sum(1 for t in final.values() if t == new),
                     remaining == 0))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_descendants_of_deleted(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    ents = brute.table(root, "entities")
    by_id = {e["id"]: e for e in ents}
    want = []
    for e in ents:
        if e["ci_type"] == "mq.Broker":
            continue
        seen, cur, depth = set(), e, 0
        while cur["parent_id"] is not None and cur["parent_id"] in by_id and cur["id"] not in seen:
            seen.add(cur["id"])
            cur, depth = by_id[cur["parent_id"]], depth + 1
            if cur["ci_type"] == "mq.Broker":
                want.append((e["id"], cur["id"], depth))
                break
    assert _rows(entity_jobs.descendants_of_deleted(spark, root)) == sorted(want)


def test_load_repository_rejects_wrong_schema(spark, scratch):
    from remodel.sources.tables import SchemaMismatch, read_table
    spark.createDataFrame([(1, "x")], "id string, ci_type string").write.parquet(f"{scratch}/entities.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "entities")


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_releases_within_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows, rel = Counter(), defaultdict(set)
    for r in brute.table(root, "task_index"):
        rows[r["task_type"]] += 1
        rel[r["task_type"]].add(r["release_uid"])
    got = {r["task_type"]: (r["index_rows"], r["releases"])
           for r in audit_jobs.approx_releases_per_task_type(spark, root).collect()}
    assert set(got) == set(rows)
    for t, (n, est) in got.items():
        exact = len(rel[t])
        assert n == rows[t]
        assert abs(est - exact) <= (0.05 * exact if exact >= 100 else 5)


def _live_docs(root):
    for r in brute.table(root, "release_docs"):
        doc, err = brute.open_doc(r["content"])
        if not err:
            yield r["ci_uid"], doc


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_inventories_and_servers(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    fields, servers, server_rel = Counter(), Counter(), defaultdict(set)
    pattern = re.compile(r"Configuration/Custom/Configuration([0-9]+)")
    for uid, doc in _live_docs(root):
        tasks, _ = brute.first_level(doc)
        for _p, _t, _task, ps in tasks:
            if not isinstance(ps, dict):
                continue
            if isinstance(ps.get("type"), str):
                for k, v in ps.items():
                    if k != "type":
                        fields[(ps["type"], k, _kind(v))] += 1
            s = ps.get("server")
            if isinstance(s, str) and pattern.fullmatch(s):
                n = int(pattern.fullmatch(s).group(1))
                servers[n] += 1
                server_rel[n].add(uid)
    assert _rows(audit_jobs.document_field_inventory(spark, root)) == \
        sorted((a, b, c, n) for (a, b, c), n in fields.items())
    cfg_type = {r["ci_uid"]: r["ci_type"] for r in brute.table(root, "configurations")}
    assert _rows(audit_jobs.server_references(spark, root)) == \
        sorted(((n, cfg_type.get(n), c, len(server_rel[n])) for n, c in servers.items()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_configuration_audits(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    inv, stale = Counter(), []
    for r in brute.table(root, "configurations"):
        doc, err = brute.open_doc(r["content"])
        if err:
            continue
        for k, v in doc.items():
            inv[(r["ci_type"], k, _kind(v))] += 1
        t = doc.get("type")
        if not isinstance(t, str) or t != r["ci_type"]:
            stale.append((r["ci_uid"], r["ci_type"], t if isinstance(t, str) else None))
    assert _rows(audit_jobs.configuration_field_inventory(spark, root)) == \
        sorted((a, b, c, n) for (a, b, c), n in inv.items())
    assert _rows(audit_jobs.stale_configuration_types(spark, root)) == sorted(stale, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_nested_mismatch_drift(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    flat = brute.flatten_release_tasks(root)
    nested, nested_rel = Counter(), defaultdict(set)
    for uid, _p, _t, s, _tid, typ, _has in flat:
        if s is not None:
            nested[typ] += 1
            nested_rel[typ].add(uid)
    assert _rows(audit_jobs.nested_task_audit(spark, root)) == \
        sorted(((t, n, len(nested_rel[t])) for t, n in nested.items()), key=repr)

    docs = {}
    for uid, p, t, s, tid, typ, _has in sorted(flat, key=lambda x: (x[0], x[1], x[2], x[3] or 0)):
        if tid is not None and (uid, tid) not in docs:
            docs[(uid, tid)] = typ
    index = {}
    for r in brute.table(root, "task_index"):
        key = (r["release_uid"], r["task_id"])
        index[key] = min(index.get(key, r["task_type"]), r["task_type"])
    want = []
    for key in set(docs) | set(index):
        d, i = docs.get(key), index.get(key)
        if key not in index:
            want.append(key + ("unindexed", None, d))
        elif key not in docs:
            want.append(key + ("no_document", i, None))
        elif d != i:
            want.append(key + ("type_differs", i, d))
    assert _rows(audit_jobs.index_document_mismatch(spark, root)) == sorted(want, key=repr)

    live = defaultdict(list)
    for uid, _p, _t, _s, tid, typ, has in flat:
        if has:
            live[(uid, tid)].append(typ)
    drift = []
    for r in brute.table(root, "task_backups"):
        doc, err = brute.open_doc(r["content"])
        if err or not isinstance(doc.get("pythonScript"), dict):
            continue
        bt = doc["pythonScript"].get("type")
        if not isinstance(bt, str):
            continue
        for lt in live.get((r["ci_uid"], r["task_id"]), []):
            if lt != bt:
                drift.append((r["task_id"], r["ci_uid"], bt, lt))
    assert _rows(audit_jobs.backup_drift(spark, root)) == sorted(drift, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_task_action_across_stores(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    old, new = "legacy.RunJob", "ci.TriggerBuild"
    selected = {r["release_uid"] for r in brute.table(root, "task_index") if r["task_type"] == old}
    backups = []
    for r in brute.table(root, "task_backups"):
        if r["ci_uid"] not in selected:
            continue
        doc, err = brute.open_doc(r["content"])
        if not err and isinstance(doc.get("pythonScript"), dict) and doc["pythonScript"].get("type") == old:
            backups.append((r["task_id"], r["ci_uid"]))
    assert _rows(document_jobs.rewrite_task_backups(spark, root)) == sorted(backups)

    arch_sel = Counter(r["releaseid"] for r in brute.table(root, "archive_task_index") if r["tasktype"] == old)
    index_rows = sum(arch_sel.values())
    archive = []
    for r in brute.table(root, "archive_releases"):
        if r["releaseid"] not in arch_sel:
            continue
        doc, err = brute.open_doc(r["releasejson"], compressed=False)
        if err:
            continue
        tasks, bad = brute.first_level(doc)
        if bad:
            continue
        n = sum(1 for *_x, ps in tasks if isinstance(ps, dict) and ps.get("type") == old)
        archive.append((r["releaseid"], n, index_rows))
    assert _rows(document_jobs.migrate_archive(spark, root)) == sorted(archive)

    objects, rejected = brute.sequential_tasks(root, [(1, old, new, [])])
    bad_live = {u for u, _ in rejected}
    live_changed = len({u for (u, *_r) in objects} - bad_live)
    counts = dict(_rows(document_jobs.migrate_tasks(spark, root)))
    assert counts["release_docs"] == live_changed
    assert counts["task_backups"] == len(backups)
    assert counts["task_index"] == sum(1 for r in brute.table(root, "task_index") if r["task_type"] == old)
    assert counts["archive_releases"] == sum(1 for _r, n, _i in archive if n > 0)
    assert counts["archive_task_index"] == index_rows


def test_read_keeps_unknown_columns(spark, scratch):
    from pyspark.sql import functions as F
    from remodel.sources.tables import read_table
    src = spark.read.parquet(f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.001/task_index.parquet")
    src.withColumn("extra", F.lit("x")).write.parquet(f"{scratch}/task_index.parquet")
    df = read_table(spark, scratch, "task_index")
    assert df.columns == ["task_uid", "task_id", "release_uid", "task_type", "extra"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_index_mismatch(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    docs = {}
    for r in brute.table(root, "archive_releases"):
        doc, err = brute.open_doc(r["releasejson"], compressed=False)
        if err:
            continue
        rows = sorted(brute.flatten(doc), key=lambda x: (x[0], x[1], x[2] or 0))
        for _p, _t, _s, tid, typ, _has in rows:
            if tid is not None and (r["releaseid"], tid) not in docs:
                docs[(r["releaseid"], tid)] = typ
    index = {}
    for r in brute.table(root, "archive_task_index"):
        key = (r["releaseid"], r["task_id"])
        index[key] = min(index.get(key, r["tasktype"]), r["tasktype"])
    want = []
    for key in set(docs) | set(index):
        d, i = docs.get(key), index.get(key)
        if key not in index:
            want.append(key + ("unindexed", None, d))
        elif key not in docs:
            want.append(key + ("no_document", i, None))
        elif d != i:
            want.append(key + ("type_differs", i, d))
    assert _rows(audit_jobs.archive_index_mismatch(spark, root)) == sorted(want, key=repr)
