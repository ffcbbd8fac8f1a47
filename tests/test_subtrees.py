"""Copies of whole subtrees, edits at named paths and replacement hints, against loops over the rows."""

import os
from collections import Counter, defaultdict

import pytest

import brute
from remodel.actions import Mapping
from remodel.functions import kernels as K
from remodel.jobs import audit_jobs, document_jobs, entity_jobs
from remodel.operators.hierarchy import copy_subtrees


def _expected_copies(rows, properties, old, new, suffix):
    """(id, source, type, name, path, parent, property rows) from (id, type, name, path, parent)."""
    items = {r[0]: r for r in rows}

    def ancestors(i):
        seen, at = set(), items[i][4]
        while at in items and at not in seen:
            seen.add(at)
            at = items[at][4]
        return seen

    above = {i: ancestors(i) for i in items}
    tops = {i for i in items if items[i][1] == old and not any(items[a][1] == old for a in above[i])}
    copied = sorted(i for i in items if i in tops or above[i] & tops)
    new_id = {i: max(items) + 1 + k for k, i in enumerate(copied)}

    def path(i):
        return items[i][3] + suffix if i in tops else f"{path(items[i][4])}/{items[i][2]}"

    return {(new_id[i], i, new if items[i][1] == old else items[i][1], items[i][2] + (suffix if i in tops else ""), path(i),
             items[i][4] if i in tops else new_id[items[i][4]], properties[i]) for i in copied}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subtree_copies_equal_a_loop(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = [(r["id"], r["ci_type"], r["name"], r["path"], r["parent_id"]) for r in brute.table(root, "entities")]
    properties = Counter(r["ci_id"] for r in brute.table(root, "ci_properties"))
    want = _expected_copies(rows, properties, "db.Instance", "db.ReplicaInstance", "-replica")
    got = [tuple(r) for r in entity_jobs.copy_subtrees(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_subtrees_with_nested_types_and_cycles(spark):
    # made up for the test: T under T, a cycle through a T with items below it, one without, an item that is its own parent
    rows = [(1, "T", "a", "a", None), (2, "x", "b", "a/b", 1), (3, "T", "c", "a/b/c", 2), (4, None, "d", "d", 3),
            (5, "T", "e", "e", 6), (6, "x", "f", "f", 5), (7, "x", "g", "g", 6), (8, "T", "h", "h", 7),
            (9, "x", "i", "i", 10), (10, "x", "j", "j", 9), (11, "T", "k", "k", 9), (12, "x", "l", "l", 11),
            (13, "T", "m", "m", 13), (14, "x", "n", "n", 13), (15, "T", "o", "o", 99), (16, "x", "p", "p", None)]
    table = spark.createDataFrame(rows, "id long, ci_type string, name string, path string, parent_id long")
    got = copy_subtrees(table, "T", "N", "-2").entities.select("id", "source_id", "ci_type", "name", "path", "parent_id")
    assert {tuple(r) + (0,) for r in got.collect()} == _expected_copies(rows, Counter(), "T", "N", "-2")


def test_paths_lead_to_objects_only():
    doc = {"a": [{"b": {"type": "t"}}, {}], "c": None, "d": [1]}
    at = lambda text: K.objects_at(doc, K.document_path(text))
    assert at("a[*].b") == {"a[1].b": {"type": "t"}}
    assert at("x.y") == {} and at("a[*]").keys() == {"a[1]", "a[2]"}
    assert at("c") is at("d[*]") is at("a") is None
    for text in ("", "a.", "a[1]", "a[*]b", ".a"):
        with pytest.raises(ValueError):
            K.document_path(text)


def _objects_by_path(doc, table):
    """``(place, object)`` where tasks and scripts may stand; None for a document of another shape."""
    def step(found, key, each):
        below = []
        for place, holder in found:
            if key not in holder:
                continue
            value, name = holder[key], f"{place}.{key}".lstrip(".")
            if each:
                if not isinstance(value, list) or any(not isinstance(v, dict) for v in value):
                    raise TypeError
                below += [(f"{name}[{k}]", v) for k, v in enumerate(value, 1)]
            elif isinstance(value, dict):
                below.append((name, value))
            else:
                raise TypeError
        return below
    if table == "task_backups":
        return step([("", doc)], "pythonScript", False)
    tasks = step(step([("", doc)], "phases", True), "tasks", True)
    return tasks + step(tasks, "pythonScript", False) + step(step(tasks, "tasks", True), "pythonScript", False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tasks_at_paths_equal_a_loop(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    body = next(r["body"] for r in brute.table(root, "mapping_files") if r["mapping_id"] == 201)
    act = Mapping.from_json(body).actions[1]
    old, new = act.arg("oldValue"), act.arg("newValue")
    want = []
    for index, key, kind, tables in (
            ("task_index", "release_uid", "task_type", [("release_docs", "ci_uid", "ci_uid", "content"),
                                                        ("task_backups", "ci_uid", "task_id", "content")]),
            ("archive_task_index", "releaseid", "tasktype", [("archive_releases", "releaseid", "releaseid", "releasejson")])):
        selected = {r[key] for r in brute.table(root, index) if r[kind] == old}
        for table, link, name, blob in tables:
            for r in brute.table(root, table):
                doc, err = brute.open_doc(r[blob], blob == "content")
                if r[link] not in selected or err:
                    continue
                try:
                    found = _objects_by_path(doc, table)
                except TypeError:
                    continue
                for place, obj in found:
                    if obj.get("type") == old:
                        edited, _ = brute.apply_edits(obj, new, act.edits)
                        want.append((table, str(r[name]), place, None if edited is None else list(edited), edited is None))
    got = [tuple(r) for r in document_jobs.migrate_tasks_at_paths(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(".tasks[" in p[7:] for _, _, p, _, _ in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggested_replacements_equal_a_loop(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    objects = defaultdict(list)
    for r in brute.table(root, "release_docs"):
        doc, err = brute.open_doc(r["content"])
        phases = None if err else doc.get("phases")
        for phase in phases if isinstance(phases, list) else []:
            for task in phase.get("tasks") or []:
                script = task.get("pythonScript")
                if isinstance(script, dict) and isinstance(script.get("type"), str):
                    objects[script["type"]].append(script.keys() - {"id", "type"})
    share = {t: {f: sum(f in o for o in found) / len(found) for f in set().union(*found)} for t, found in objects.items()}
    want = {}
    for a in share:
        for b in share:
            if a.rpartition(".")[0] == "legacy" != b.rpartition(".")[0]:
                x, y = share[a], share[b]
                top = sum(max(x.get(f, 0), y.get(f, 0)) for f in x.keys() | y.keys())
                low = sum(min(x[f], y[f]) for f in x.keys() & y.keys())
                want[a, b] = (pytest.approx(low / top if top else 0), sorted(x.keys() & y.keys()), sorted(x.keys() - y.keys()),
                              sorted(y.keys() - x.keys()))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in audit_jobs.suggest_replacements(spark, root).collect()}
    assert got == want and want
