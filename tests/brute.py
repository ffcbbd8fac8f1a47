"""Plain-Python versions of the document jobs, written independently of the library.

They read the Parquet tables with pyarrow and walk every document in a loop,
running task actions strictly one after another (the index retyped after each
action). Tests compare the Spark jobs with them on whole tables.
"""

from __future__ import annotations

import json
import zlib

import pyarrow.parquet as pq

BLANK_MAX = 0x20


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def inflate(blob):
    if blob is None:
        return None, "null"
    d = zlib.decompressobj()
    try:
        data = d.decompress(blob)
    except zlib.error:
        return None, "corrupt"
    if not d.eof:
        return None, "corrupt"
    try:
        return data.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "corrupt"


def parse(text):
    try:
        return json.loads(text, parse_float=lambda s: ("num", s)), None
    except ValueError:
        return None, "corrupt"


def open_doc(blob, compressed=True):
    """(object, error) with error null / corrupt / not_object."""
    if compressed:
        text, err = inflate(blob)
    elif blob is None:
        text, err = None, "null"
    else:
        try:
            text, err = blob.decode("utf-8"), None
        except UnicodeDecodeError:
            text, err = None, "corrupt"
    if err:
        return None, err
    value, err = parse(text)
    if err:
        return None, err
    if not isinstance(value, dict):
        return None, "not_object"
    return value, None


def blank(s):
    return all(ord(c) <= BLANK_MAX for c in s)


# ------------------------------------------------------------ field edits

class Reject(Exception):
    pass


def scalar(v):
    if isinstance(v, list) and len(v) == 1:
        v = v[0]
    if v is None or isinstance(v, (dict, list)):
        raise Reject()
    return v


def text_of(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, tuple):
        return v[1]
    if isinstance(v, str):
        return v
    return str(v)


def as_int(v):
    v = scalar(v)
    if isinstance(v, bool):
        raise Reject()
    if isinstance(v, str):
        s = v[1:] if v[:1] in "+-" else v
        if not s or not s.isascii() or not s.isdigit():
            raise Reject()
        n = int(v)
    elif isinstance(v, tuple):
        from decimal import Decimal
        d = Decimal(v[1])
        n = int(d)  # int() truncates toward zero
    else:
        n = int(v)
    if not -(2 ** 31) <= n < 2 ** 31:
        raise Reject()
    return n


def constant(value, vtype, blank_ok):
    vtype = vtype.lower()
    if vtype == "string_value":
        return value
    if vtype == "integer_value":
        return int(value)
    if vtype == "boolean_value":
        return value.lower() == "true"
    if vtype in ("json_value", "list_of_string_value"):
        if blank(value):
            return {} if vtype == "json_value" else []
        return json.loads(value)
    raise ValueError(vtype)


def apply_edits(obj, new_type, edits):
    """Returns (new object or None when rejected, warnings [(pos, field, reason)])."""
    o = dict(obj)
    if new_type is not None:
        o.pop("type", None)
        o["type"] = new_type
    warns = []
    for pos, e in enumerate(edits, start=1):
        kind, p = e["action"].lower(), e["properties"]
        name = p["name"]
        if kind == "create":
            if name in o:
                warns.append((pos, name, "exists"))
            else:
                o[name] = constant(p["value"], p["valueDataType"], False)
            continue
        if name not in o:
            warns.append((pos, name, "missing"))
            continue
        try:
            if kind == "delete":
                del o[name]
            elif kind == "updatename":
                vt = p["valueDataType"].lower()
                v = o[name]
                if vt == "string_value":
                    nv = text_of(scalar(v))
                elif vt == "integer_value":
                    nv = as_int(v)
                elif vt == "boolean_value":
                    s = scalar(v)
                    nv = s if isinstance(s, bool) else text_of(s).lower() == "true"
                elif vt == "json_value":
                    if not isinstance(v, dict):
                        raise Reject()
                    nv = v
                else:
                    if not isinstance(v, list):
                        raise Reject()
                    nv = v
                del o[name]
                o[p["newName"]] = nv
            elif kind == "updatevalue":
                del o[name]
                o[name] = constant(p["newValue"], p["valueDataType"], True)
            elif kind == "updatekind":
                s = text_of(scalar(o[name]))
                del o[name]
                o[name] = [] if blank(s) else [s]
        except Reject:
            return None, warns
    return o, warns


# ------------------------------------------------------------ walkers

def first_level(doc, parent="pythonScript"):
    """([(phase_pos, task_pos, task, script)], bad_shape) for first-level tasks."""
    out = []
    if "phases" not in doc:
        return out, False
    if not isinstance(doc["phases"], list):
        return out, True
    bad = False
    for p, ph in enumerate(doc["phases"], 1):
        if not isinstance(ph, dict) or "tasks" not in ph:
            continue
        if not isinstance(ph["tasks"], list):
            bad = True
            continue
        for t, task in enumerate(ph["tasks"], 1):
            if isinstance(task, dict):
                out.append((p, t, task, task.get(parent)))
    return out, bad


def flatten(doc):
    rows = []
    phases = doc.get("phases")
    if not isinstance(phases, list):
        return rows

    def row(task, p, t, s):
        ps = task.get("pythonScript")
        typ = ps.get("type") if isinstance(ps, dict) and isinstance(ps.get("type"), str) else task.get("type")
        tid = task.get("id")
        return (p, t, s, tid if isinstance(tid, str) else None,
                typ if isinstance(typ, str) else None, isinstance(ps, dict))

    for p, ph in enumerate(phases, 1):
        if not isinstance(ph, dict) or not isinstance(ph.get("tasks"), list):
            continue
        for t, task in enumerate(ph["tasks"], 1):
            if not isinstance(task, dict):
                continue
            rows.append(row(task, p, t, None))
            if isinstance(task.get("tasks"), list):
                for s, sub in enumerate(task["tasks"], 1):
                    if isinstance(sub, dict):
                        rows.append(row(sub, p, t, s))
    return rows


def flatten_release_tasks(root):
    out = []
    for r in table(root, "release_docs"):
        doc, err = open_doc(r["content"])
        if err:
            continue
        out += [(r["ci_uid"],) + x for x in flatten(doc)]
    return out


def sequential_tasks(root, actions, parent="pythonScript", docs_out=None):
    """Run task actions one by one over the live releases with the live index.

    ``actions`` is a list of (step, old, new, edits). Returns
    (objects, rejected) where objects maps (ci_uid, phase, task) ->
    list of (step, old_type, new_type, keys, warnings, rejected). With
    ``docs_out`` the documents opened, as left after all actions, are added
    to it by release key.
    """
    index = [[r["release_uid"], r["task_type"]] for r in table(root, "task_index")]
    docs = {r["ci_uid"]: r["content"] for r in table(root, "release_docs")}
    parsed = {}
    objects, rejected = {}, set()
    for step, old, new, edits in actions:
        selected = {u for u, t in index if t == old}
        for uid in selected:
            if uid not in docs:
                continue
            if uid not in parsed:
                parsed[uid] = open_doc(docs[uid])
            doc, err = parsed[uid]
            if err:
                rejected.add((uid, step))
                continue
            tasks, bad = first_level(doc, parent)
            if bad:
                rejected.add((uid, step))
            for p, t, task, ps in tasks:
                if isinstance(ps, dict) and ps.get("type") == old:
                    edited, warns = apply_edits(ps, new, edits)
                    if edited is None:
                        rejected.add((uid, step))
                        info = (step, old, old, None, len(warns), True)
                    else:
                        task[parent] = edited
                        info = (step, old, new, list(edited), len(warns), False)
                    objects.setdefault((uid, p, t, task.get("id")), []).append(info)
        for row in index:
            if row[1] == old:
                row[1] = new
    if docs_out is not None:
        docs_out.update({u: d for u, (d, e) in parsed.items() if not e})
    return objects, rejected
