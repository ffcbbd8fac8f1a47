"""The document kernels: the Python that runs on executors, over Arrow batches.

Spark has no zlib codec and no lossless JSON editor, so every read or rewrite
of a stored document goes through one of the vectorised UDFs built here. Each
one takes a whole Arrow batch of blobs and returns one struct per row; joins,
selection, counting and id work stay in Catalyst around them.

Rewriting kernels take their selector as an input column (the sorted list of
action steps that select the row). A row with no steps is passed through with
its bytes untouched and is never inflated or parsed, which is what keeps an
unselected corrupt document out of the rejects and keeps the cost proportional
to the selected rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from remodel.functions import edits as E
from remodel.functions import jsontext as J

# ------------------------------------------------------------------ schemas

TASK_ROW = T.StructType([
    T.StructField("phase_pos", T.IntegerType()), T.StructField("task_pos", T.IntegerType()),
    T.StructField("sub_pos", T.IntegerType()), T.StructField("task_id", T.StringType()),
    T.StructField("task_type", T.StringType()), T.StructField("has_script", T.BooleanType()),
    T.StructField("script_type", T.StringType()), T.StructField("server", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("field", T.StringType()), T.StructField("kind", T.StringType())]))),
])
TASKS = T.StructType([T.StructField("error", T.StringType()),
                      T.StructField("tasks", T.ArrayType(TASK_ROW))])

ROOT_FIELDS = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("root_type", T.StringType()),
    T.StructField("root_type_kind", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("field", T.StringType()), T.StructField("kind", T.StringType())]))),
])

EDITED_OBJECT = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("phase_pos", T.IntegerType()),
    T.StructField("task_pos", T.IntegerType()), T.StructField("task_id", T.StringType()),
    T.StructField("old_type", T.StringType()), T.StructField("new_type", T.StringType()),
    T.StructField("keys", T.ArrayType(T.StringType())), T.StructField("warnings", T.IntegerType()),
    T.StructField("rejected", T.BooleanType()), T.StructField("status", T.StringType()),
    T.StructField("probe", T.StringType()), T.StructField("before", T.StringType()),
    T.StructField("path", T.StringType()),
])
EDIT_WARNING = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("phase_pos", T.IntegerType()),
    T.StructField("task_pos", T.IntegerType()), T.StructField("task_id", T.StringType()),
    T.StructField("edit", T.IntegerType()), T.StructField("field", T.StringType()),
    T.StructField("reason", T.StringType()),
])
REJECT = T.StructType([T.StructField("step", T.IntegerType()), T.StructField("reason", T.StringType())])
TYPE_USES = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("found", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()), T.StructField("uses", T.LongType())]))),
])
FIELD_CHANGES = T.ArrayType(T.StructType([
    T.StructField("old_type", T.StringType()), T.StructField("new_type", T.StringType()),
    T.StructField("field", T.StringType()), T.StructField("change", T.StringType())]))
REWRITE = T.StructType([
    T.StructField("content", T.BinaryType()), T.StructField("changed", T.BooleanType()),
    T.StructField("root_type", T.StringType()),
    T.StructField("objects", T.ArrayType(EDITED_OBJECT)),
    T.StructField("warnings", T.ArrayType(EDIT_WARNING)),
    T.StructField("rejects", T.ArrayType(REJECT)),
    T.StructField("undo", T.BinaryType()), T.StructField("after", T.StringType()),
])
RESTORED = T.StructType([T.StructField("content", T.BinaryType()), T.StructField("json", T.StringType())])


def _arrow(spark_type):
    return to_arrow_type(spark_type)


def _clean(value):
    """Replace unpaired surrogates (legal in JSON escapes, not in UTF-8) by U+FFFD."""
    if isinstance(value, str):
        return value.encode("utf-8", "surrogatepass").decode("utf-8", "replace")
    if isinstance(value, list):
        return [_clean(v) for v in value]
    if isinstance(value, dict):
        return {k: _clean(v) for k, v in value.items()}
    return value


def _to_arrow(rows: list, arrow_type):
    """Rows to an Arrow array; text Arrow cannot carry is cleaned rather than
    failing the whole batch."""
    try:
        return pa.array(rows, type=arrow_type)
    except (UnicodeEncodeError, pa.ArrowInvalid):
        return pa.array([_clean(r) for r in rows], type=arrow_type)


def _once(kernel):
    """Mark a kernel so Catalyst evaluates it once per row.

    Without this, a filter or generator on one field of the kernel's struct
    (e.g. the implicit ``size(...) > 0`` of ``inline``) is pushed below the
    projection and the optimizer extracts a second copy of the UDF, opening
    every document twice.
    """
    return kernel.asNondeterministic()


# ----------------------------------------------------------- read kernels

# Most inflated text that a decoding task holds at once, apart from one longer document.
DECODED_BYTES = 1 << 22


def _decode(blob, compressed: bool, check_object: bool) -> tuple[str | None, str | None]:
    """``(json, error)`` of one stored document."""
    try:
        text = J.blob_to_text(blob, compressed)
    except J.BadDocument as bad:
        return None, bad.reason
    if check_object:
        try:
            value, _ = J.loads(text)
            return text, None if isinstance(value, dict) else J.NOT_OBJECT
        except (ValueError, RecursionError):
            return text, J.CORRUPT
    return text, None


def decode_batches(compressed: bool, check_object: bool):
    """Function for ``mapInArrow``: ``(key, blob)`` -> ``(key, json, error)``.

    With ``check_object`` the text must also parse as a JSON object (error
    ``not_object`` or ``corrupt`` otherwise); without it only the bytes are
    checked. ``json`` is NULL whenever the bytes could not be turned into text.
    A batch of blobs may inflate to any size, so the output is cut into batches
    of about ``DECODED_BYTES`` of text.
    """

    def decode(batches):
        for batch in batches:
            keys, names = batch.column(0), [batch.schema.names[0], "json", "error"]
            done, texts, errors, size = 0, [], [], 0

            def cut():
                return pa.RecordBatch.from_arrays(
                    [keys.slice(done, len(texts)), pa.array(texts, pa.string()), pa.array(errors, pa.string())], names)

            for blob in batch.column(1):
                text, error = _decode(blob.as_py(), compressed, check_object)
                texts.append(text)
                errors.append(error)
                size += len(text or "")
                if size >= DECODED_BYTES:
                    yield cut()
                    done, texts, errors, size = done + len(texts), [], [], 0
            yield cut()

    return decode


def decode_column(compressed: bool):
    """UDF: blob -> its text, NULL when the bytes cannot be turned into text.

    For small documents next to other columns; :func:`decode_batches` bounds the memory.
    """

    @F.arrow_udf(T.StringType())
    def decode(blobs: pa.Array) -> pa.Array:
        return pa.array([_decode(blob.as_py(), compressed, False)[0] for blob in blobs], type=pa.string())

    return _once(decode)


def encode_column(compressed: bool):
    """UDF: JSON text -> stored blob (zlib when ``compressed``); NULL stays NULL."""

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else J.text_to_blob(t, compressed)
                         for t in texts.to_pylist()], type=pa.binary())

    return _once(encode)


def health_column(compressed: bool):
    """UDF: blob -> NULL when it holds a JSON object, else ``null``, ``corrupt``
    or ``not_object``."""

    @F.arrow_udf(T.StringType())
    def health(blobs: pa.Array) -> pa.Array:
        out = []
        for blob in blobs.to_pylist():
            try:
                J.read_object(blob, compressed)
                out.append(None)
            except J.BadDocument as bad:
                out.append(bad.reason)
        return _to_arrow(out, pa.string())

    return _once(health)


def script_type_column(compressed: bool, parent: str = "pythonScript"):
    """UDF: task blob -> the ``type`` of its top-level script object when that is
    an object holding a string type, else NULL (also for unreadable blobs)."""

    @F.arrow_udf(T.StringType())
    def script_type(blobs: pa.Array) -> pa.Array:
        out = []
        for blob in blobs.to_pylist():
            try:
                doc, _ = J.read_object(blob, compressed)
            except J.BadDocument:
                out.append(None)
                continue
            script = doc.get(parent)
            kind = script.get("type") if isinstance(script, dict) else None
            out.append(kind if isinstance(kind, str) else None)
        return _to_arrow(out, pa.string())

    return _once(script_type)


def _text_or_none(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    return J.scalar_text(value)


def _task_row(task, phase_pos, task_pos, sub_pos, parent):
    script = task.get(parent)
    has_script = isinstance(script, dict)
    script_type = script.get("type") if has_script and isinstance(script.get("type"), str) else None
    own_type = task.get("type")
    server = script.get("server") if has_script else None
    fields = None
    if script_type is not None:
        fields = [{"field": k, "kind": J.kind(v)} for k, v in script.items() if k != "type"]
    return {
        "phase_pos": phase_pos, "task_pos": task_pos, "sub_pos": sub_pos,
        "task_id": _text_or_none(task.get("id")),
        "task_type": script_type if script_type is not None else _text_or_none(own_type),
        "has_script": has_script, "script_type": script_type,
        "server": server if isinstance(server, str) else None,
        "fields": fields,
    }


def release_tasks(doc: dict, parent: str = "pythonScript") -> list:
    """Every task at ``phases[p].tasks[t]`` and one level below at ``.tasks[s]``."""
    rows = []
    phases = doc.get("phases")
    if not isinstance(phases, list):
        return rows
    for p, phase in enumerate(phases, start=1):
        if not isinstance(phase, dict) or not isinstance(phase.get("tasks"), list):
            continue
        for t, task in enumerate(phase["tasks"], start=1):
            if not isinstance(task, dict):
                continue
            rows.append(_task_row(task, p, t, None, parent))
            subtasks = task.get("tasks")
            if isinstance(subtasks, list):
                for s, sub in enumerate(subtasks, start=1):
                    if isinstance(sub, dict):
                        rows.append(_task_row(sub, p, t, s, parent))
    return rows


def tasks_column(compressed: bool, parent: str = "pythonScript"):
    """UDF: release blob -> ``struct<error, tasks>`` listing every task it holds."""
    out_type = _arrow(TASKS)

    @F.arrow_udf(TASKS)
    def tasks(blobs: pa.Array) -> pa.Array:
        rows = []
        for blob in blobs.to_pylist():
            try:
                doc, _ = J.read_object(blob, compressed)
                rows.append({"error": None, "tasks": release_tasks(doc, parent)})
            except J.BadDocument as bad:
                rows.append({"error": bad.reason, "tasks": None})
        return _to_arrow(rows, out_type)

    return _once(tasks)


def root_fields_column(compressed: bool):
    """UDF: document blob -> its root ``type`` and the JSON kind of each root field."""
    out_type = _arrow(ROOT_FIELDS)

    @F.arrow_udf(ROOT_FIELDS)
    def root_fields(blobs: pa.Array) -> pa.Array:
        rows = []
        for blob in blobs.to_pylist():
            try:
                doc, _ = J.read_object(blob, compressed)
            except J.BadDocument as bad:
                rows.append({"error": bad.reason, "root_type": None, "root_type_kind": None,
                             "fields": None})
                continue
            root_type = doc.get("type")
            rows.append({
                "error": None,
                "root_type": root_type if isinstance(root_type, str) else None,
                "root_type_kind": J.kind(root_type) if "type" in doc else None,
                "fields": [{"field": k, "kind": J.kind(v)} for k, v in doc.items()],
            })
        return _to_arrow(rows, out_type)

    return _once(root_fields)


def plugin_types(doc, plugin: str) -> dict:
    """How many JSON objects, at any depth, hold each ``type`` of a plugin (``<plugin>.<name>``)."""
    uses, todo = {}, [doc]
    while todo:
        value = todo.pop()
        if isinstance(value, dict):
            name = value.get("type")
            if isinstance(name, str) and name.rpartition(".")[0] == plugin:
                uses[name] = uses.get(name, 0) + 1
            todo.extend(value.values())
        elif isinstance(value, list):
            todo.extend(value)
    return uses


def plugin_types_column(compressed: bool, plugin: str):
    """UDF: blob -> ``struct<error, found>``, the plugin's types in the document."""
    out_type = _arrow(TYPE_USES)

    @F.arrow_udf(TYPE_USES)
    def types(blobs: pa.Array) -> pa.Array:
        rows = []
        for blob in blobs.to_pylist():
            try:
                doc, _ = J.read_object(blob, compressed)
            except J.BadDocument as bad:
                rows.append({"error": bad.reason, "found": None})
                continue
            rows.append({"error": None, "found": [{"type": t, "uses": n}
                                                  for t, n in plugin_types(doc, plugin).items()]})
        return _to_arrow(rows, out_type)

    return _once(types)


# --------------------------------------------------------- rewrite kernels

@dataclass(frozen=True)
class Step:
    """What one action step does to the objects it selects.

    ``new_type`` None leaves the type alone (field edits only); ``probe`` names
    a field whose value is reported after the edits.
    """

    step: int
    old_type: str
    new_type: str | None
    parent: str = "pythonScript"
    edits: tuple = ()
    probe: str | None = None
    paths: tuple = ()


_PATH = re.compile(r"[^.\[\]]+(\[\*\])?(\.[^.\[\]]+(\[\*\])?)*")


def document_path(text: str) -> tuple:
    """A path such as ``phases[*].tasks[*].pythonScript`` as ``(key, whether it holds an array)`` pairs."""
    if not _PATH.fullmatch(text):
        raise ValueError(f"not a document path: {text!r}")
    return tuple((key.removesuffix("[*]"), key.endswith("[*]")) for key in text.split("."))


_SUCCESS = {E.CREATE: "added", E.DELETE: "dropped", E.RENAME: "renamed", E.SET: "set",
            E.TO_LIST: "converted"}


def _status(step: Step, outcome: E.EditOutcome) -> str:
    if outcome.rejected:
        return "rejected"
    if len(step.edits) == 1:
        return outcome.warnings[0][2] if outcome.warnings else _SUCCESS[step.edits[0].kind]
    return "edited"


def _dump_value(value) -> str:
    try:
        return J.dumps(value)
    except TypeError:
        return J.dumps(value, exact=True)


def _edit_one(obj, step: Step, where, objects, warnings, path=None):
    phase_pos, task_pos, task_id = where
    old = obj.get("type")
    before = _dump_value(obj[step.probe]) if step.probe is not None and step.probe in obj else None
    outcome = E.edit_object(obj, step.new_type, step.edits)
    probe = None
    if step.probe is not None and not outcome.rejected and step.probe in obj:
        probe = _dump_value(obj[step.probe])
    objects.append({
        "step": step.step, "phase_pos": phase_pos, "task_pos": task_pos, "task_id": task_id,
        "old_type": old, "new_type": obj.get("type") if not outcome.rejected else old,
        "keys": None if outcome.rejected else list(obj.keys()),
        "warnings": len(outcome.warnings), "rejected": outcome.rejected,
        "status": _status(step, outcome), "probe": probe, "before": before,
        "path": path,
    })
    for pos, field, reason in outcome.warnings:
        warnings.append({"step": step.step, "phase_pos": phase_pos, "task_pos": task_pos,
                         "task_id": task_id, "edit": pos, "field": field, "reason": reason})
    return outcome.rejected


def _matches(obj, step: Step) -> bool:
    return isinstance(obj, dict) and isinstance(obj.get("type"), str) and obj["type"] == step.old_type


def edit_release(doc: dict, step: Step, objects: list, warnings: list) -> str | None:
    """Run one step over the first-level tasks of a release; returns a reject reason."""
    if "phases" not in doc:
        return None
    phases = doc["phases"]
    if not isinstance(phases, list):
        return "bad_shape"
    reason = None
    for p, phase in enumerate(phases, start=1):
        if not isinstance(phase, dict) or "tasks" not in phase:
            continue
        tasks = phase["tasks"]
        if not isinstance(tasks, list):
            reason = "bad_shape"
            continue
        for t, task in enumerate(tasks, start=1):
            if not isinstance(task, dict):
                continue
            obj = task.get(step.parent)
            if _matches(obj, step):
                if _edit_one(obj, step, (p, t, _text_or_none(task.get("id"))), objects, warnings):
                    reason = reason or "coercion"
    return reason


def _is_object_list(value) -> bool:
    return isinstance(value, list) and all(isinstance(item, dict) for item in value)


def tasks_at_any_depth(doc: dict) -> list | None:
    """``(path, task)`` of every task of a release, those inside group tasks included.

    ``path`` holds the 1-based positions from the phase down. None when phases
    or any tasks are present but not a list of objects.
    """
    phases = doc.get("phases", [])
    if not _is_object_list(phases):
        return None
    found, todo = [], [((p,), phase) for p, phase in enumerate(phases, start=1)]
    while todo:
        path, holder = todo.pop()
        tasks = holder.get("tasks", [])
        if not _is_object_list(tasks):
            return None
        below = [(path + (t,), task) for t, task in enumerate(tasks, start=1)]
        found += below
        todo += below
    return sorted(found, key=lambda item: item[0])


def edit_grouped_release(doc: dict, step: Step, objects: list, warnings: list) -> str | None:
    """Run one step over the tasks of a release at every depth."""
    tasks = tasks_at_any_depth(doc)
    if tasks is None:
        return "bad_shape"
    reason = None
    for path, task in tasks:
        obj = task.get(step.parent)
        if _matches(obj, step):
            where = (path[0], path[1], _text_or_none(task.get("id")))
            if _edit_one(obj, step, where, objects, warnings, ".".join(map(str, path))):
                reason = "coercion"
    return reason


def objects_at(doc: dict, path: tuple) -> dict | None:
    """Place -> object for all objects that a path leads to; None when a value on the way has another kind."""
    found = {"": doc}
    for key, each in path:
        below = {}
        for place, holder in found.items():
            if key not in holder:
                continue
            value, name = holder[key], f"{place}.{key}" if place else key
            if each and _is_object_list(value):
                below |= {f"{name}[{k}]": item for k, item in enumerate(value, start=1)}
            elif not each and isinstance(value, dict):
                below[name] = value
            else:
                return None
        found = below
    return found


def edit_at_paths(doc: dict, step: Step, objects: list, warnings: list) -> str | None:
    """Run one step over all objects that its paths lead to, each one once and all found before any is edited."""
    found = {}
    for path in step.paths:
        there = objects_at(doc, path)
        if there is None:
            return "bad_shape"
        found |= there
    reason = None
    for place, obj in sorted(found.items()):
        if _matches(obj, step) and _edit_one(obj, step, (None, None, None), objects, warnings, place):
            reason = "coercion"
    return reason


def edit_backup(doc: dict, step: Step, objects: list, warnings: list) -> str | None:
    """Run one step over the top-level script object of a task backup."""
    obj = doc.get(step.parent)
    if _matches(obj, step):
        if _edit_one(obj, step, (None, None, _text_or_none(doc.get("id"))), objects, warnings):
            return "coercion"
    return None


def retype_root(doc: dict, step: Step, objects: list, warnings: list) -> str | None:
    """Set a configuration's root ``type`` (removed and added again, so it moves last)."""
    doc.pop("type", None)
    doc["type"] = step.new_type
    return None


_WALKERS = {"release": edit_release, "grouped_release": edit_grouped_release, "backup": edit_backup, "root": retype_root,
            "paths": edit_at_paths}


def _undo_patch(blob, doc, compressed: bool) -> bytes:
    """The stored difference that turns a rewritten document back into the one it was."""
    old, _ = J.read_object(blob, compressed)
    try:
        return J.serialize(J.difference(old, doc), True)
    except RecursionError:
        return J.serialize([old], True)


def rewrite(blob, steps, program: dict, shape: str, compressed: bool, content: bool = True,
            undo: bool = False) -> dict:
    """Apply the selected steps, in order, to one stored document.

    ``content`` is the new blob only when the document changed, else NULL:
    callers keep the stored bytes on the JVM side, so unchanged documents are
    not shipped back from Python. Without ``content`` it is always NULL; the
    document is still written out as text, so the same ones are rejected.
    With ``undo`` a changed document also gives the difference that restores
    it and ``after``, the SHA-256 of its new blob, by which it is found again.
    """
    empty = {"content": None, "changed": False, "root_type": None,
             "objects": [], "warnings": [], "rejects": [], "undo": None, "after": None}
    if not steps:
        return empty
    try:
        doc, _exact = J.read_object(blob, compressed)
    except J.BadDocument as bad:
        empty["rejects"] = [{"step": s, "reason": bad.reason} for s in steps]
        return empty
    walker = _WALKERS[shape]
    objects, warnings, rejects = [], [], []
    try:
        for s in steps:
            reason = walker(doc, program[s], objects, warnings)
            if reason is not None:
                rejects.append({"step": s, "reason": reason})
        touched = shape == "root" or any(not o["rejected"] for o in objects)
        changed = touched and not rejects
        new_blob = J.serialize(doc, compressed and (content or undo)) if changed else None
        patch = _undo_patch(blob, doc, compressed) if changed and undo else None
    except Exception as exc:
        # One document that cannot be handled must not fail the task: it is
        # reported as rejected at every step that selects it, which also
        # stops the migration from publishing.
        empty["rejects"] = [{"step": s, "reason": f"error: {type(exc).__name__}"} for s in steps]
        return empty
    root_type = doc.get("type") if shape == "root" and not rejects else None
    return {"content": new_blob if content else None, "changed": changed, "root_type": root_type,
            "objects": objects, "warnings": warnings, "rejects": rejects,
            "undo": patch, "after": sha256(new_blob).hexdigest() if patch is not None else None}


def restore_column():
    """UDF: ``(blob, undo patch, whether blobs are compressed)`` -> the document as it was, as blob and as text."""
    out_type = _arrow(RESTORED)

    @F.arrow_udf(RESTORED)
    def restored(blobs: pa.Array, patches: pa.Array, compressed: pa.Array) -> pa.Array:
        rows = []
        for blob, patch, packed in zip(blobs, patches, compressed.to_pylist()):
            doc, _ = J.read_object(blob.as_py(), packed)
            difference, _ = J.loads(J.blob_to_text(patch.as_py(), True))
            back = J.serialize(J.restore(doc, difference), packed)
            rows.append({"content": back, "json": J.blob_to_text(back, packed)})
        return _to_arrow(rows, out_type)

    return _once(restored)


def rewrite_column(program: dict, shape: str, compressed: bool, content: bool = True, undo: bool = False):
    """UDF: ``(blob, steps)`` -> ``REWRITE`` struct, for one document shape.

    Pass the blob only for selected rows (``when(steps is not null, blob)``)
    so unselected documents never leave the JVM.

    ``shape`` is ``release`` (tasks under phases), ``grouped_release`` (also
    the tasks inside group tasks), ``backup`` (one task), ``paths`` (the objects
    at the steps' paths) or ``root`` (a configuration's root type). ``program`` maps each step number
    to its :class:`Step`; it is small and shipped with the function.
    """
    out_type = _arrow(REWRITE)

    @F.arrow_udf(REWRITE)
    def rewrite_batch(blobs: pa.Array, steps: pa.Array) -> pa.Array:
        rows = [rewrite(b, s, program, shape, compressed, content, undo)
                for b, s in zip(blobs.to_pylist(), steps.to_pylist())]
        return _to_arrow(rows, out_type)

    return _once(rewrite_batch)


def _script_objects(doc: dict, shape: str, parent: str) -> list:
    """The script objects that a step can edit, in document order."""
    if shape == "backup":
        holders = [doc]
    else:
        phases = doc.get("phases")
        task_lists = [phase.get("tasks") for phase in (phases if isinstance(phases, list) else [])
                      if isinstance(phase, dict)]
        holders = [task for tasks in task_lists if isinstance(tasks, list) for task in tasks
                   if isinstance(task, dict)]
    return [holder[parent] for holder in holders if isinstance(holder.get(parent), dict)]


def _sorted_keys(value):
    if isinstance(value, dict):
        return {k: _sorted_keys(value[k]) for k in sorted(value)}
    return [_sorted_keys(v) for v in value] if isinstance(value, list) else value


def _field_texts(obj: dict) -> dict:
    return {name: _dump_value(_sorted_keys(value)) for name, value in obj.items()}


def field_changes(blob, steps, program: dict, shape: str, compressed: bool) -> list:
    """Per script object, the fields that the steps add, remove or change.

    Key order is no change. A document that the steps reject changes nothing.
    """
    try:
        doc, _ = J.read_object(blob, compressed)
    except J.BadDocument:
        return []
    scripts = [obj for parent in sorted({program[s].parent for s in steps})
               for obj in _script_objects(doc, shape, parent)]
    before = [(obj.get("type"), _field_texts(obj)) for obj in scripts]
    for s in steps:
        if _WALKERS[shape](doc, program[s], [], []) is not None:
            return []
    rows = []
    for obj, (old_type, old) in zip(scripts, before):
        new = _field_texts(obj)
        changes = [(name, "removed") for name in old if name not in new]
        changes += [(name, "changed" if name in old else "added") for name in new if old.get(name) != new[name]]
        rows += [{"old_type": _text_or_none(old_type), "new_type": _text_or_none(obj.get("type")),
                  "field": name, "change": change} for name, change in changes]
    return rows


def field_changes_column(program: dict, shape: str, compressed: bool):
    """UDF: ``(blob, steps)`` -> the field changes of the document's script objects."""
    out_type = _arrow(FIELD_CHANGES)

    @F.arrow_udf(FIELD_CHANGES)
    def changes(blobs: pa.Array, steps: pa.Array) -> pa.Array:
        return _to_arrow([field_changes(b, s, program, shape, compressed)
                          for b, s in zip(blobs.to_pylist(), steps.to_pylist())], out_type)

    return _once(changes)
