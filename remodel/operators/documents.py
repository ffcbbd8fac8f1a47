"""Operators on document tables: configurations, releases, backups, indexes.

A task action renames a task type. Which documents it opens is decided by the
task index alone: a release is selected when the index, as left by the earlier
actions, lists a task of the old type for it; its backups follow it. Inside a
selected release, every first-level ``phases[*].tasks[*].<parent>`` object of
the old type is retyped and field-edited.

A list of task actions is fused into one pass per document. An index row's
type at step k depends only on its starting type, so from the rules alone we
know, for each starting type, the steps whose old type it will hold. Joining
that small lookup (bounded by the number of actions) to the index gives each
release the sorted list of steps that select it; the kernel then runs exactly
those steps in order. The result equals running the actions one by one, with
one decode and one encode per document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remodel import session
from remodel.functions import kernels as K
from remodel.operators.entities import compose_renames, lookup_column
from remodel.session import spread

BITMAP_KEYS = 32_768  # bits in one of Spark's bitmaps
BITMAP_ROW = BITMAP_KEYS // 8


def step_lookup(renames) -> dict[str, list[int]]:
    """For ordered ``(step, old, new)`` renames: starting type -> steps it is selected by.

    A type no rename names is never selected, so the lookup only holds named
    types and its size is bounded by the number of renames.
    """
    renames = list(renames)
    starts = {old for _, old, _ in renames}
    lookup = {}
    for start in starts:
        current, hits = start, []
        for step, old, new in renames:
            if current == old:
                hits.append(step)
                current = new
        if hits:
            lookup[start] = hits
    return lookup


def lookup_map(lookup: dict[str, list[int]]) -> Column:
    """A literal ``map<string, array<int>>`` column of a step lookup."""
    pairs = []
    for t, steps in sorted(lookup.items()):
        pairs += [F.lit(t), F.array(*[F.lit(s) for s in steps])]
    return F.create_map(*pairs)


def steps_by_key(index: DataFrame, key_col: str, type_col: str, lookup: dict) -> DataFrame:
    """``(key, steps)``: the sorted steps selecting each document, from its index rows.

    The filter on the named types reaches the index scan. Duplicate
    ``(key, step)`` pairs are merged map-side before the shuffle, so a document
    with very many index rows still ends with at most one entry per step.
    """
    if not lookup:
        return index.sparkSession.createDataFrame([], f"{key_col} {dict(index.dtypes)[key_col]}, "
                                                      "steps array<int>")
    hits = (index.filter(F.col(type_col).isin(list(lookup)))
            .select(key_col, F.explode(F.try_element_at(lookup_map(lookup), F.col(type_col))).alias("step"))
            .distinct())
    return hits.groupBy(key_col).agg(F.array_sort(F.collect_set("step")).alias("steps"))


def affected_documents(releases: DataFrame, index: DataFrame, old: str,
                       key: str = "ci_uid", index_key: str = "release_uid",
                       index_type: str = "task_type") -> DataFrame:
    """Releases the index says hold a task of ``old``, with the number of such
    index rows. No document is opened; index rows of missing releases drop out."""
    counts = (index.filter(F.col(index_type) == F.lit(old)).groupBy(index_key)
              .agg(F.count(F.lit(1)).alias("indexed_tasks"))
              .withColumnRenamed(index_key, key))
    return releases.select(key).join(counts, key)


def retype_index(index: DataFrame, type_col: str, renames) -> DataFrame:
    """The index with its type column renamed by ordered ``(old, new)`` pairs."""
    return index.withColumn(type_col, lookup_column(F.col(type_col), compose_renames(list(renames))))


@dataclass(frozen=True)
class Selection:
    """The sorted selecting steps per document key (column ``_steps``), written
    once to the shared folder, with its row count."""

    frame: DataFrame
    rows: int


def select_steps(steps: DataFrame) -> Selection:
    """Write a ``(key, steps)`` table once so that counting it and joining it
    (possibly to several document tables) never compute it again, and no cached
    data outlives the job."""
    written, rows = session.cut_lineage_counted(steps.withColumnRenamed("steps", "_steps"))
    return Selection(written, rows)


def _numbered_bitmaps(selection: DataFrame, number: Column) -> DataFrame:
    """``(_bucket, _sets)``: per 32,768 numbers, a bitmap of the keys that each list of steps selects."""
    per_steps = selection.groupBy(F.bitmap_bucket_number(number).alias("_bucket"), "_steps").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    return per_steps.groupBy("_bucket").agg(F.collect_list(F.struct("bits", "_steps")).alias("_sets"))


def _holds(bits: Column, number: Column) -> Column:
    """Whether a bitmap has a number's bit set."""
    at = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(bits, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (at % 8).cast("int")) == 1


def _attach_by_bitmap(docs: DataFrame, key: str, side: DataFrame, rows: int, selected_only: bool) -> DataFrame:
    """Attach the steps of a selection that is too large to broadcast as rows.

    Whole-number keys lie close together, so one bit for each key in their range
    tells exactly which steps select a document: nothing is shuffled. Where that
    would take more than ``BITMAP_BYTES``, and for text keys, the bitmaps hold
    hashed keys and only rule documents out; those that may be selected are then
    joined by key. Either way no document that no step selects is moved, apart
    from the few whose hash meets a selected one's.
    """
    number = None
    if dict(docs.dtypes)[key] in ("bigint", "int", "smallint", "tinyint"):
        number = F.col(key).cast("bigint")
        bitmaps = side.select(F.bitmap_bucket_number(number), "_steps").distinct().count()
        if bitmaps * BITMAP_ROW > session.BITMAP_BYTES:
            number = None
    exact = number is not None
    if not exact:
        # 16 bits a key leave about one false match in 16; very large selections get all the bits there may be
        number = F.pmod(F.xxhash64(key), F.lit(min(16 * rows + BITMAP_KEYS, 8 * session.BITMAP_BYTES)))
    found = side if exact else side.select(key, F.lit(None).cast("array<int>").alias("_steps"))
    sets = F.broadcast(session.cut_lineage(_numbered_bitmaps(found, number)))
    joined = docs.join(sets, F.bitmap_bucket_number(number) == F.col("_bucket"), "inner" if selected_only else "left")
    hit = F.filter("_sets", lambda s: _holds(s["bits"], number))
    if exact:
        out = joined.select(*docs.columns, F.get(hit, F.lit(0))["_steps"].alias("_steps"))
        return out.filter(F.col("_steps").isNotNull()) if selected_only else out
    maybe = F.coalesce(F.size(hit) > 0, F.lit(False))
    near = joined.filter(maybe).select(*docs.columns).join(side, key, "inner" if selected_only else "left").select(
        *docs.columns, "_steps")
    if selected_only:
        return near
    return near.unionByName(joined.filter(~maybe).select(*docs.columns, F.lit(None).cast("array<int>").alias("_steps")))


def attach_steps(docs: DataFrame, key: str, steps, broadcast_rows: int | None = None,
                 steps_key: str | None = None, selected_only: bool = False) -> DataFrame:
    """Join the selecting steps to the documents as column ``_steps``.

    Documents that no step selects stay, without steps, unless ``selected_only``.

    The selection is usually a small part of a huge document table. When its
    row count is within ``broadcast_rows`` it is broadcast; beyond that it is
    broadcast as bitmaps (see :func:`_attach_by_bitmap`). Documents that no
    step selects are never shuffled.
    """
    sel = steps if isinstance(steps, Selection) else select_steps(steps)
    limit = session.BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
    side = sel.frame.withColumnRenamed(steps_key or key, key)
    if sel.rows > limit:
        return _attach_by_bitmap(docs, key, side, sel.rows, selected_only)
    # the join moves the key to the front; published tables keep their column order
    return docs.join(F.broadcast(side), key, "inner" if selected_only else "left").select(*docs.columns, "_steps")


def rewrite_documents(docs: DataFrame, key: str, blob: str, steps,
                      program: dict, shape: str, compressed: bool,
                      steps_key: str | None = None, content: bool = True, undo: bool = False) -> DataFrame:
    """Run the kernel over a document table; adds a ``r`` struct column.

    ``steps`` gives the selecting steps per document key, as a frame or a
    :class:`Selection` (see :func:`attach_steps`); ``steps_key`` names its key
    column when it differs from ``key``. Without ``steps`` every row is
    selected by every step of ``program``. Rows no step selects pass through
    unopened. Without ``content`` only selected rows are returned, with what
    happens to them but neither their old nor their new document. With
    ``undo`` the kernel also records how to restore each changed document.
    """
    docs = spread(docs)
    if steps is None:
        all_steps = F.array(*[F.lit(s) for s in sorted(program)])
        framed = docs.withColumn("_steps", all_steps)
    else:
        framed = attach_steps(docs, key, steps, steps_key=steps_key, selected_only=not content)
    kernel = K.rewrite_column(program, shape, compressed, content, undo)
    # Only selected documents are shipped to the Python workers.
    selected_blob = F.when(F.col("_steps").isNotNull(), F.col(blob))
    out = framed.withColumn("r", kernel(selected_blob, F.col("_steps")))
    return out if content else out.drop(blob)


def rewritten_content(rewritten: DataFrame, blob: str) -> DataFrame:
    """The table with its document column replaced by the kernel's output
    (the stored bytes wherever the document did not change)."""
    cols = [F.coalesce(F.col("r.content"), F.col(blob)).alias(blob) if c == blob else F.col(c)
            for c in rewritten.columns if c not in ("r", "_steps")]
    return rewritten.select(*cols)


def index_rows_by_step(index: DataFrame, type_col: str, lookup: dict) -> DataFrame:
    """``(step, rows_affected)``: index rows each step retypes, repeats included."""
    return (index.filter(F.col(type_col).isin(list(lookup)))
            .select(F.explode(F.try_element_at(lookup_map(lookup), F.col(type_col))).alias("step"))
            .groupBy("step").agg(F.count(F.lit(1)).alias("rows_affected")))


# ------------------------------------------------------- table-level codecs

def decode_documents(docs: DataFrame, key: str, blob: str, compressed: bool,
                     check_object: bool = False) -> DataFrame:
    """``(key, json, error)``: stored blobs as text; ``error`` is ``null``,
    ``corrupt`` or (with ``check_object``) ``not_object``."""
    return spread(docs).select(key, blob).mapInArrow(
        K.decode_batches(compressed, check_object), f"`{key}` {dict(docs.dtypes)[key]}, json string, error string")


def encode_documents(docs: DataFrame, text: str, blob: str, compressed: bool) -> DataFrame:
    """Replace ``blob`` by the encoding of ``text`` wherever ``text`` is not NULL."""
    encoded = K.encode_column(compressed)(F.col(text))
    return docs.withColumn(blob, F.when(F.col(text).isNotNull(), encoded).otherwise(F.col(blob)))


# ---------------------------------------------------- table-level field edits

def edit_fields(docs: DataFrame, key: str, blob: str, where_type: str, edits,
                new_type: str | None = None, parent: str = "pythonScript", shape: str = "backup",
                compressed: bool = True, probe: str | None = None, content: bool = True) -> DataFrame:
    """Retype (when ``new_type`` is given) and field-edit every ``parent`` object
    of type ``where_type`` in a document table, edits in list order.

    ``edits`` are field-edit mappings (``{"action", "properties"}``) or
    prepared edits. ``shape`` is ``backup`` (the object at the top of each
    document) or ``release`` (first-level tasks under phases). Adds the kernel's
    ``r`` struct: the rewritten blob, one entry per edited object with its
    status and keys, the skipped edits and any rejects. Without ``content``
    the documents themselves are left out.
    """
    from remodel.functions.edits import PreparedEdit, prepare_edit
    prepared = tuple(e if isinstance(e, PreparedEdit) else prepare_edit(e["action"], e["properties"])
                     for e in edits)
    program = {1: K.Step(1, where_type, new_type, parent, prepared, probe)}
    return rewrite_documents(docs, key, blob, None, program, shape, compressed, content=content)


def add_field(docs, key, blob, where_type, name, value, value_type, **kw) -> DataFrame:
    """Add a typed constant where the key is absent; an existing key (even null) is kept."""
    return edit_fields(docs, key, blob, where_type, [{"action": "create", "properties": {
        "name": name, "value": value, "valueDataType": value_type}}], probe=name, **kw)


def drop_field(docs, key, blob, where_type, name, **kw) -> DataFrame:
    """Remove a key; a missing key is a warning."""
    return edit_fields(docs, key, blob, where_type,
                       [{"action": "delete", "properties": {"name": name}}], **kw)


def rename_field(docs, key, blob, where_type, name, new_name, value_type, **kw) -> DataFrame:
    """Move a value to a new key, coercing it to ``value_type``; overwrites the target."""
    return edit_fields(docs, key, blob, where_type, [{"action": "updateName", "properties": {
        "name": name, "newName": new_name, "valueDataType": value_type}}], probe=new_name, **kw)


def set_field(docs, key, blob, where_type, name, new_value, value_type, **kw) -> DataFrame:
    """Replace an existing value with a typed constant; never inserts."""
    return edit_fields(docs, key, blob, where_type, [{"action": "updateValue", "properties": {
        "name": name, "newValue": new_value, "valueDataType": value_type}}], probe=name, **kw)


def field_to_list(docs, key, blob, where_type, name, **kw) -> DataFrame:
    """Wrap text in a one-element list (blank text gives an empty list)."""
    return edit_fields(docs, key, blob, where_type, [{"action": "updateKind", "properties": {
        "name": name, "oldKindType": "string_value", "newKindType": "list_of_string_value"}}],
        probe=name, **kw)
