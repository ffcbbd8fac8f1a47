"""Jobs that publish around rejected documents, against loops over every document."""

import copy
import json
import os
from collections import Counter

import pytest

import brute
from remodel.functions import jsontext as J
from remodel.jobs import document_jobs, quarantine_jobs
from remodel.plans import mappings, quarantine
from remodel.sources import snapshots
from remodel.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]
STORES = [("task_index", "release_uid", "task_type", [("release_docs", "ci_uid", "content", True),
                                                      ("task_backups", "ci_uid", "content", True)]),
          ("archive_task_index", "releaseid", "tasktype", [("archive_releases", "releaseid", "releasejson", False)])]


def _actions(root):
    body = json.loads(next(r for r in brute.table(root, "mapping_files") if r["mapping_id"] == 201)["body"])
    acts = sorted(enumerate(body["actions"], start=1), key=lambda pa: pa[1].get("order", pa[0]))
    return [(step, a["type"], a["properties"]["oldValue"], a["properties"]["newValue"], a.get("contentActions", []))
            for step, (_, a) in enumerate(acts, start=1)]


def _holders(table, doc):
    """The objects that hold a script object, and whether the document is badly shaped."""
    if table == "task_backups":
        return [doc], False
    tasks, bad = brute.first_level(doc)
    return [t[2] for t in tasks], bad


def _text(value):
    if isinstance(value, dict):
        return repr({k: _text(value[k]) for k in sorted(value)})
    return repr([_text(v) for v in value]) if isinstance(value, list) else repr(value)


def _replay(root):
    """Run the mapping step by step: ``(counts, final documents, final types, field changes)``."""
    actions = _actions(root)
    counts, documents, types, changes = {}, [], [], Counter()
    configs = []
    for r in brute.table(root, "configurations"):
        doc, err = brute.open_doc(r["content"])
        kind, steps = r["ci_type"], 0
        for _, typ, old, new, _ in actions:
            if typ == "ci" and kind == old:
                kind, steps = new, steps + 1
        held = bool(steps and err)
        configs.append("held_back" if held else "migrated" if steps else "untouched")
        if steps and not held:
            doc["type"] = kind
        documents.append(("configurations", doc, err))
        types.append(("configurations", r["ci_type"] if held else kind))
    counts["configurations"] = Counter(configs)
    for index_name, index_key, type_col, tables in STORES:
        index = [[r[index_key], r[type_col], r[type_col], False] for r in brute.table(root, index_name)]
        docs = []
        for table, key, blob, compressed in tables:
            for r in brute.table(root, table):
                doc, err = brute.open_doc(r[blob], compressed)
                docs.append({"table": table, "key": r[key], "doc": doc, "before": copy.deepcopy(doc), "err": err,
                             "edited": False})
        held = set()
        for _, typ, old, new, edits in actions:
            if typ != "task":
                continue
            selected = {row[0] for row in index if row[2] == old}
            for d in docs:
                if d["key"] not in selected:
                    continue
                if d["err"]:
                    held.add(d["key"])
                    continue
                holders, bad = _holders(d["table"], d["doc"])
                if bad:
                    held.add(d["key"])
                for holder in holders:
                    script = holder.get("pythonScript")
                    if isinstance(script, dict) and script.get("type") == old:
                        edited, _ = brute.apply_edits(script, new, edits)
                        if edited is None:
                            held.add(d["key"])
                        else:
                            holder["pythonScript"] = edited
                            d["edited"] = True
            for row in index:
                if row[2] == old:
                    row[2], row[3] = new, True
        counts[index_name] = Counter("held_back" if k in held else "migrated" if hit else "untouched"
                                     for k, _, _, hit in index)
        types += [(index_name, before if k in held else after) for k, before, after, _ in index]
        for table, *_ in tables:
            rows = [d for d in docs if d["table"] == table]
            counts[table] = Counter("held_back" if d["key"] in held else "migrated" if d["edited"] else "untouched"
                                    for d in rows)
            for d in rows:
                free = d["key"] not in held
                documents.append((table, d["doc"] if free else d["before"], d["err"]))
                if not free or not d["edited"]:
                    continue
                for a, b in zip(_holders(table, d["before"])[0], _holders(table, d["doc"])[0]):
                    a, b = a.get("pythonScript"), b.get("pythonScript")
                    if not isinstance(a, dict):
                        continue
                    for field in a.keys() | b.keys():
                        change = ("added" if field not in a else "removed" if field not in b else
                                  "changed" if _text(a[field]) != _text(b[field]) else None)
                        if change:
                            changes[table, a["type"], b["type"], field, change] += 1
    return counts, documents, types, changes


def _legacy(name):
    return isinstance(name, str) and "." in name and name[:name.rindex(".")] == "legacy"


def _count_types(value, table, uses):
    if isinstance(value, dict):
        if _legacy(value.get("type")):
            uses[table, "document", value["type"]] += 1
        for v in value.values():
            _count_types(v, table, uses)
    elif isinstance(value, list):
        for v in value:
            _count_types(v, table, uses)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_jobs_equal_a_step_by_step_run(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    counts, documents, types, changes = _replay(root)
    got = {r["tbl"]: (r["migrated"], r["held_back"], r["untouched"])
           for r in quarantine_jobs.migrate_with_quarantine(spark, root).collect()}
    assert got == {t: (c["migrated"], c["held_back"], c["untouched"]) for t, c in counts.items()}

    got = {tuple(r)[:5]: r["objects"] for r in quarantine_jobs.document_change_summary(spark, root).collect()}
    assert got == dict(changes)

    uses = Counter((table, "column", t) for table, t in types if _legacy(t))
    for table, doc, err in documents:
        if err:
            uses[table, "document", None] += 1
        else:
            _count_types(doc, table, uses)
    got = {tuple(r)[:3]: r["uses"] for r in quarantine_jobs.plugin_removal_check(spark, root).collect()}
    assert got == dict(uses)


def _tasks(holder, path):
    """Every task below a phase or task; raises ValueError where tasks are no list of objects."""
    tasks = holder.get("tasks", [])
    if not isinstance(tasks, list) or not all(isinstance(t, dict) for t in tasks):
        raise ValueError
    for i, task in enumerate(tasks, start=1):
        yield [*path, i], task
        yield from _tasks(task, [*path, i])


@pytest.mark.parametrize("folder", FOLDERS)
def test_grouped_tasks_are_edited_at_every_depth(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    _, _, old, new, edits = _actions(root)[1]
    want = []
    for index_name, index_key, type_col, tables in STORES:
        selected = {r[index_key] for r in brute.table(root, index_name) if r[type_col] == old}
        table, key, blob, compressed = tables[0]
        for r in brute.table(root, table):
            doc, err = brute.open_doc(r[blob], compressed)
            if r[key] not in selected or err:
                continue
            try:
                found = list(_tasks({"tasks": doc.get("phases", [])}, []))
            except ValueError:
                continue
            for path, task in found:
                script = task.get("pythonScript")
                if len(path) > 1 and isinstance(script, dict) and script.get("type") == old:
                    edited, _ = brute.apply_edits(script, new, edits)
                    want.append((table, str(r[key]), ".".join(map(str, path)), task.get("id"),
                                 None if edited is None else tuple(edited), edited is None))
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r)
           for r in document_jobs.migrate_grouped_tasks(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_held_back_rows_keep_their_stored_values(spark, sf, scratch):
    mapping = mappings.load_mapping(read_table(spark, sf, "mapping_files"), 201)
    tables = {t: read_table(spark, sf, t) for t in quarantine.UNITS}
    run = quarantine.check_mapping(tables, mapping)
    folder = run.publish(os.path.join(scratch, "published"))
    published = snapshots.read_snapshot(spark, folder)
    for name, before in tables.items():
        assert published[name].columns == before.columns
        assert published[name].count() == before.count()
        assert run.held_rows(name).exceptAll(published[name]).isEmpty()
    assert published["quarantine"].columns == ["tbl", "doc_key", "step", "reason"]
    assert not published["quarantine"].isEmpty()


def _repaired(rows, table, blob, compressed):
    """Rows with every labels value of an old script emptied that is not a plain text; made up for the test."""
    out = []
    for r in rows:
        row = r.asDict()
        doc, err = brute.open_doc(row[blob], compressed)
        for holder in ([] if err else _holders(table, doc)[0]):
            script = holder.get("pythonScript")
            if isinstance(script, dict) and isinstance(script.get("labels", ""), (dict, list, type(None))):
                script["labels"] = ""
                row[blob] = J.serialize(doc, compressed)
        out.append(row)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_finished_migration_equals_one_run_over_repaired_tables(spark, data_root, scratch, folder):
    root = os.path.join(data_root, folder)
    mapping = mappings.load_mapping(read_table(spark, root, "mapping_files"), 201)
    tables = {t: read_table(spark, root, t) for t in quarantine.UNITS}
    first = quarantine.check_mapping(tables, mapping)
    first.publish(f"{scratch}/first")
    held = quarantine.held_back_tables(spark, f"{scratch}/first")
    fixed = dict(tables)
    for table, blob, compressed in (("release_docs", "content", True), ("task_backups", "content", True),
                                    ("archive_releases", "releasejson", False)):
        rows = _repaired(held[table].collect(), table, blob, compressed)
        held[table] = spark.createDataFrame(rows, tables[table].schema)
        fixed[table] = first.free_rows(table).unionByName(held[table])
    counts = {r.tbl: r for r in quarantine.finish_migration(
        spark, f"{scratch}/first", held, mapping, f"{scratch}/second").collect()}
    whole = quarantine.check_mapping(fixed, mapping)
    whole.publish(f"{scratch}/whole")
    second, want = (snapshots.read_snapshot(spark, f"{scratch}/{name}") for name in ("second", "whole"))
    expected = {r.tbl: r for r in want["summary"].collect()}
    for name in tables:
        assert sorted(second[name].collect(), key=repr) == sorted(want[name].collect(), key=repr), name
        c, e = counts[name], expected[name]
        assert (c.migrated_before + c.migrated_now, c.held_back, c.untouched) == (e.migrated, e.held_back, e.untouched)
    assert sum(c.migrated_now for c in counts.values()) > 0
    # only rows of units that were held back are written again
    assert spark.read.parquet(f"{scratch}/second/release_docs").count() == held["release_docs"].count()
    again = quarantine.finish_migration(spark, f"{scratch}/second", quarantine.held_back_tables(
        spark, f"{scratch}/second"), mapping, f"{scratch}/third")
    assert again.agg({"migrated_now": "sum"}).first()[0] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_undo_restores_every_row(spark, data_root, scratch, folder):
    root = os.path.join(data_root, folder)
    mapping = mappings.load_mapping(read_table(spark, root, "mapping_files"), 201)
    tables = {t: read_table(spark, root, t) for t in quarantine.UNITS}
    run = quarantine.check_mapping(tables, mapping, undo=True)
    published = run.publish(f"{scratch}/published")
    restored = quarantine.undo_migration(spark, published, f"{scratch}/undone").collect()
    migrated = {r.tbl: r.migrated for r in run.counts().collect()}
    assert Counter(r.tbl for r in restored) == Counter(migrated)
    undone = snapshots.read_snapshot(spark, f"{scratch}/undone")

    def rows(df):
        blob = next((c for c in ("content", "releasejson") if c in df.columns), None)
        found = Counter()
        for r in df.collect():
            row = r.asDict()
            if blob:
                try:
                    row[blob] = J.dumps(J.read_object(row[blob], blob == "content")[0], exact=True)
                except J.BadDocument:
                    pass
            found[repr(row)] += 1
        return found

    for name, before in tables.items():
        assert rows(undone[name]) == rows(before), name
    texts = {J.dumps(J.read_object(r.content, True)[0], exact=True) for r in tables["release_docs"].collect()
             if r.content and not _unreadable(r.content)}
    assert all(r.json in texts for r in restored if r.tbl == "release_docs")


def _unreadable(blob):
    try:
        J.read_object(blob, True)
    except J.BadDocument:
        return True


def test_the_search_for_plugin_types_opens_documents_in_small_batches(spark, data_root, scratch):
    most = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(most, "10000")
    tables = {t: read_table(spark, f"{data_root}/sf0.001", t) for t in quarantine.UNITS}
    folder = snapshots.write_snapshot(tables, f"{scratch}/snapshot", {})
    assert quarantine.plugin_uses(spark, folder, "legacy").count() > 0
    assert int(spark.conf.get(most)) <= 1000
