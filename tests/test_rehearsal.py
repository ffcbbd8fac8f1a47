"""The small repository shows all that the whole one does, and holds what belongs to its releases."""

import os
import re
from collections import Counter

import pytest

import brute
from remodel.functions import jsontext as J
from remodel.jobs import document_jobs
from remodel.plans.rehearsal import extract_examples


def _expected(root):
    out, servers = Counter(), set()
    for table, key, blob, belonging in (
            ("release_docs", "ci_uid", "content", (("task_backups", "ci_uid", "task_id"), ("task_index", "release_uid", "task_uid"))),
            ("archive_releases", "releaseid", "releasejson", (("archive_task_index", "releaseid", "releaseid"),))):
        least, named = {}, {}
        for r in brute.table(root, table):
            doc, err = brute.open_doc(r[blob], blob == "content")
            shown = {err} if err else set()
            phases = None if err else doc.get("phases")
            for phase in phases if isinstance(phases, list) else []:
                for task in phase.get("tasks") or []:
                    script = task.get("pythonScript")
                    if not isinstance(script, dict):
                        continue
                    found = re.fullmatch(r"Configuration/Custom/Configuration([0-9]+)", str(script.get("server")))
                    if found:
                        named.setdefault(r[key], set()).add(int(found[1]))
                    if isinstance(script.get("type"), str):
                        # numbers with a point or exponent are parsed to pairs
                        shown |= {(script["type"], k, "number" if isinstance(v, tuple) else J.kind(v))
                                  for k, v in script.items() if k != "type"}
            for what in shown:
                least[what] = min(least.get(what, r[key]), r[key])
        chosen = set(least.values())
        servers |= set().union(*(named.get(k, set()) for k in chosen))
        for name, link, row_key in ((table, key, key), *belonging):
            out.update((name, str(r[row_key])) for r in brute.table(root, name) if r[link] in chosen)
    out.update(("configurations", str(r["ci_uid"])) for r in brute.table(root, "configurations") if r["ci_uid"] in servers)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extracted_rows_equal_a_loop(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = Counter(tuple(r) for r in document_jobs.extract_test_repository(spark, root).collect())
    assert got == _expected(root)


def test_extracting_again_changes_nothing(spark, sf):
    once = extract_examples(document_jobs._docs(spark, sf))
    twice = extract_examples(once)
    for name, rows in once.items():
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, twice[name].collect())) and rows.count() > 0
