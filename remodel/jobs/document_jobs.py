"""Ready-to-run document-layout jobs: codecs, field edits, task and type migrations.

Each job takes ``(spark, root)`` with ``root`` the export folder. The constants
are the example migration the jobs carry out; the operators take any types,
fields and mappings. Jobs that publish write into a new run folder under the
session's shared folder and publish nothing when a selected document is
rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remodel.actions import Action
from remodel.functions import edits as E
from remodel.functions import kernels as K
from remodel.functions.kernels import Step
from remodel.operators import documents as D
from remodel.plans import document_migration as dm
from remodel.plans import mappings
from remodel.plans.rehearsal import extract_examples
from remodel.session import cut_lineage_all, new_run_dir, spread
from remodel.sources import snapshots
from remodel.sources.tables import read_table

OLD_TASK, NEW_TASK, PARENT = "legacy.RunJob", "ci.TriggerBuild", "pythonScript"
SCRIPT_TASK = "ops.RunScript"
DOCUMENT_MAPPING = 201


def _t(spark, root, name):
    return read_table(spark, root, name)


def _docs(spark, root):
    names = ("configurations", "release_docs", "task_index", "task_backups", "archive_releases",
             "archive_task_index")
    return {n: _t(spark, root, n) for n in names}


def _mapping(spark, root, mapping_id=DOCUMENT_MAPPING):
    return mappings.load_mapping(_t(spark, root, "mapping_files"), mapping_id).check()


# ----------------------------------------------------------------- codecs

def decode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Inflate the live release blobs into JSON text, flagging undecodable rows."""
    return D.decode_documents(_t(spark, root, "release_docs"), "ci_uid", "content", compressed=True)


def decode_archive_documents(spark: SparkSession, root: str) -> DataFrame:
    """Decode the plain UTF-8 archived release documents, flagging bad rows."""
    return D.decode_documents(_t(spark, root, "archive_releases"), "releaseid", "releasejson",
                              compressed=False, check_object=True)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Compress decoded JSON text back into live-store blobs; decoding restores it."""
    docs = spread(_t(spark, root, "release_docs"))
    decoded = docs.withColumn("json", K.decode_column(True)(F.col("content")))
    return D.encode_documents(decoded, "json", "content", compressed=True).select("ci_uid", "content")


# ------------------------------------------------------- single field edits

def _objects(rewritten: DataFrame) -> DataFrame:
    """One row per edited object, with the backup row's own task id and release."""
    rows = rewritten.select(F.col("task_id").alias("_row_task_id"), "ci_uid", F.inline("r.objects"))
    return rows.drop("task_id").withColumnRenamed("_row_task_id", "task_id")


def _backups(spark, root):
    return _t(spark, root, "task_backups")


def add_field(spark: SparkSession, root: str) -> DataFrame:
    """Add a string field to matching script objects where it is absent."""
    rows = _objects(D.add_field(_backups(spark, root), "ci_uid", "content", SCRIPT_TASK,
                                "shell", "/bin/sh", "string_value", content=False))
    return rows.select("task_id", "ci_uid", "status", F.col("probe").alias("value"))


def drop_field(spark: SparkSession, root: str) -> DataFrame:
    """Remove a field from matching script objects, warning where it is absent."""
    rows = _objects(D.drop_field(_backups(spark, root), "ci_uid", "content", OLD_TASK, "note", content=False))
    return rows.select("task_id", "ci_uid", "status")


def rename_field(spark: SparkSession, root: str) -> DataFrame:
    """Move retries to maxRetries as a 32-bit integer; reject what cannot be coerced."""
    rows = _objects(D.rename_field(_backups(spark, root), "ci_uid", "content", SCRIPT_TASK,
                                   "retries", "maxRetries", "integer_value", content=False))
    return rows.select("task_id", "ci_uid", "status",
                       F.when(F.col("status") == "renamed", F.col("probe")).alias("value"))


def set_field(spark: SparkSession, root: str) -> DataFrame:
    """Replace an existing field's value with a boolean constant; never insert."""
    rows = _objects(D.set_field(_backups(spark, root), "ci_uid", "content", OLD_TASK,
                                "verbose", "true", "boolean_value", content=False))
    return rows.select("task_id", "ci_uid", "status",
                       F.when(F.col("status") == "set", F.col("probe")).alias("value"))


def field_to_list(spark: SparkSession, root: str) -> DataFrame:
    """Turn a text field into a list of text: blank gives an empty list."""
    rows = _objects(D.field_to_list(_backups(spark, root), "ci_uid", "content", OLD_TASK, "labels", content=False))
    return rows.select("task_id", "ci_uid", "status",
                       F.when(F.col("status") == "converted", F.col("probe")).alias("value"))


def _action(mapping, step) -> Action:
    return next(a for a in mapping.actions if a.step == step)


def edit_fields(spark: SparkSession, root: str) -> DataFrame:
    """Apply step 3's retype and field edits to the matching backup script objects."""
    step = dm.task_program([_action(_mapping(spark, root), 3)])[3]
    rows = _objects(D.edit_fields(_backups(spark, root), "ci_uid", "content", step.old_type, step.edits,
                                  new_type=step.new_type, parent=step.parent, content=False))
    return rows.select("task_id", "ci_uid", "keys", "warnings", "rejected")


# ------------------------------------------------------------ one action

def retype_configurations(spark: SparkSession, root: str) -> DataFrame:
    """Rename a configuration type in the type column and the document root."""
    cfg = spread(_t(spark, root, "configurations"))
    old, new = "legacy.BuildServer", "ci.BuildServer"
    program = {1: Step(1, old, new)}
    steps = F.when(F.col("ci_type") == F.lit(old), F.array(F.lit(1)))
    out = cfg.withColumn("r", K.rewrite_column(program, "root", True)(F.when(steps.isNotNull(), F.col("content")),
                                                                      steps))
    changed = F.coalesce(F.col("ci_type") == F.lit(old), F.lit(False))
    return out.select("ci_uid", F.when(changed, F.lit(new)).otherwise(F.col("ci_type")).alias("ci_type"),
                      F.col("r.root_type").alias("root_type"), changed.alias("changed"))


def affected_documents(spark: SparkSession, root: str) -> DataFrame:
    """Live releases the index says hold a task of the old type; nothing is opened."""
    return D.affected_documents(_t(spark, root, "release_docs"), _t(spark, root, "task_index"), OLD_TASK)


AFFECTED_DOCUMENTS_SQL = """
SELECT r.ci_uid, count(*) AS indexed_tasks FROM release_docs r
JOIN task_index t ON t.release_uid = r.ci_uid AND t.task_type = 'legacy.RunJob' GROUP BY r.ci_uid
"""


def _single_retype(old=OLD_TASK, new=NEW_TASK, edits=()):
    return {1: Step(1, old, new, PARENT, tuple(edits))}


def _rewrite_live(spark, root, program):
    lookup = D.step_lookup(dm.renames_of(program))
    steps = D.steps_by_key(_t(spark, root, "task_index"), "release_uid", "task_type", lookup)
    return D.rewrite_documents(_t(spark, root, "release_docs"), "ci_uid", "content",
                               steps.withColumnRenamed("release_uid", "ci_uid"), program,
                               "release", True, content=False)


def rewrite_nested_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Retype the first-level script objects of the old type in selected releases."""
    out = _rewrite_live(spark, root, _single_retype())
    objs = out.filter(F.size("r.rejects") == 0).select("ci_uid", F.inline("r.objects"))
    return objs.filter(~F.col("rejected")).select("ci_uid", "phase_pos", "task_pos", "task_id", "new_type")


def rewrite_task_backups(spark: SparkSession, root: str) -> DataFrame:
    """Retype the script object of backups of releases the index selects."""
    program = _single_retype()
    lookup = D.step_lookup(dm.renames_of(program))
    steps = D.steps_by_key(_t(spark, root, "task_index"), "release_uid", "task_type", lookup)
    out = D.rewrite_documents(_t(spark, root, "task_backups"), "ci_uid", "content",
                              steps.withColumnRenamed("release_uid", "ci_uid"), program, "backup", True,
                              content=False)
    return out.filter(F.col("r.changed")).select("task_id", "ci_uid")


def retype_task_index(spark: SparkSession, root: str) -> DataFrame:
    """Rename a task type on every live index row."""
    idx = D.retype_index(_t(spark, root, "task_index"), "task_type", [(OLD_TASK, NEW_TASK)])
    return idx.select("task_uid", "task_type")


RETYPE_TASK_INDEX_SQL = """
SELECT task_uid, CASE WHEN task_type = 'legacy.RunJob' THEN 'ci.TriggerBuild' ELSE task_type END AS task_type
FROM task_index
"""


def migrate_archive(spark: SparkSession, root: str) -> DataFrame:
    """Apply the task retype to the archive store: documents and index."""
    program = _single_retype()
    lookup = D.step_lookup(dm.renames_of(program))
    aidx = _t(spark, root, "archive_task_index")
    steps = D.steps_by_key(aidx, "releaseid", "tasktype", lookup)
    out = D.rewrite_documents(_t(spark, root, "archive_releases"), "releaseid", "releasejson",
                              steps, program, "release", False, content=False)
    index_rows = aidx.filter(F.col("tasktype") == F.lit(OLD_TASK)).count()
    return (out.filter(F.size("r.rejects") == 0)
            .select("releaseid",
                    F.size(F.filter("r.objects", lambda o: ~o["rejected"])).alias("tasks_retyped"),
                    F.lit(index_rows).cast("bigint").alias("index_rows")))


TASK_DOCUMENTS = {"release_docs": dm.LIVE_RELEASES, "task_backups": dm.BACKUPS, "archive_releases": dm.ARCHIVE}


def migrate_tasks(spark: SparkSession, root: str) -> DataFrame:
    """One task action across live releases, backups, index and archive.

    A first pass over the selected documents finds those that are rejected. Only
    when there are none, the five rewritten tables are published to a new run
    folder; otherwise the folder receives only the list of rejected documents.
    The result counts the rows each table changed.
    """
    program = _single_retype()
    tables = _docs(spark, root)
    index, archive_index = tables["task_index"], tables["archive_task_index"]
    lookup = D.step_lookup(dm.renames_of(program))
    live = D.select_steps(D.steps_by_key(index, "release_uid", "task_type", lookup)
                          .withColumnRenamed("release_uid", "ci_uid"))
    archived = D.select_steps(D.steps_by_key(archive_index, "releaseid", "tasktype", lookup))

    def rewritten(content):
        return {name: D.rewrite_documents(tables[name], key, blob, archived if name == "archive_releases" else live,
                                          program, shape, compressed, content=content)
                for name, key, blob, compressed, shape in TASK_DOCUMENTS.values()}

    docs = cut_lineage_all(rewritten(content=False))
    keys = {"release_docs": "ci_uid", "task_backups": "task_id", "archive_releases": "releaseid"}
    rejects = None
    for n, df in docs.items():
        part = df.select(F.lit(n).alias("tbl"), F.col(keys[n]).cast("string").alias("doc_key"),
                         F.explode("r.rejects").alias("x")).select("tbl", "doc_key", "x.step", "x.reason")
        rejects = part if rejects is None else rejects.unionByName(part)
    folder = new_run_dir(spark, "tasks")
    if not rejects.isEmpty():
        rejects.write.parquet(f"{folder}/rejected")
    else:
        pairs = [(OLD_TASK, NEW_TASK)]
        snapshots.write_snapshot(
            {n: D.rewritten_content(df, TASK_DOCUMENTS[n][2]) for n, df in rewritten(content=True).items()}
            | {"task_index": D.retype_index(index, "task_type", pairs),
               "archive_task_index": D.retype_index(archive_index, "tasktype", pairs)}, folder)
    counts = [docs[n].filter(F.col("r.changed")).select(F.lit(n).alias("tbl")) for n in docs]
    counts.append(index.filter(F.col("task_type") == F.lit(OLD_TASK)).select(F.lit("task_index").alias("tbl")))
    counts.append(archive_index.filter(F.col("tasktype") == F.lit(OLD_TASK))
                  .select(F.lit("archive_task_index").alias("tbl")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    tbls = spark.createDataFrame([(t,) for t in ("release_docs", "task_backups", "task_index",
                                                 "archive_releases", "archive_task_index")], "tbl string")
    agg = out.groupBy("tbl").agg(F.count(F.lit(1)).alias("rows_changed"))
    return tbls.join(agg, "tbl", "left").select("tbl", F.coalesce("rows_changed", F.lit(0)).alias("rows_changed"))


def migrate_grouped_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Step 2 of the mapping on the scripts of tasks at every depth, both stores.

    A plain task action leaves tasks inside group tasks on the old type. Releases
    are selected by the indexes as usual. The rewritten releases and indexes are
    published only when no selected release is rejected; otherwise the run
    folder receives the list of rejected releases. One row per script object.
    """
    program = dm.task_program([_action(_mapping(spark, root), 2)])
    lookup = D.step_lookup(dm.renames_of(program))
    pairs = [(old, new) for _, old, new in dm.renames_of(program)]
    stores = (("release_docs", "ci_uid", "content", True, "task_index", "release_uid", "task_type"),
              ("archive_releases", "releaseid", "releasejson", False, "archive_task_index", "releaseid", "tasktype"))
    tables = {name: _t(spark, root, name) for store in stores for name in (store[0], store[4])}
    selected = {name: D.select_steps(D.steps_by_key(tables[index], index_key, index_type, lookup))
                for name, _, _, _, index, index_key, index_type in stores}

    def rewritten(content):
        return {name: D.rewrite_documents(tables[name], key, blob, selected[name], program, "grouped_release",
                                          compressed, steps_key=index_key, content=content)
                for name, key, blob, compressed, _, index_key, _ in stores}

    checked = cut_lineage_all(rewritten(content=False))
    releases = dm.union([checked[name].select(F.lit(name).alias("tbl"), F.col(key).cast("string").alias("doc_key"), "r")
                         for name, key, *_ in stores])
    rejects = releases.select("tbl", "doc_key", F.inline("r.rejects"))
    folder = new_run_dir(spark, "grouped-tasks")
    if not rejects.isEmpty():
        rejects.write.parquet(f"{folder}/rejected")
    else:
        documents = rewritten(content=True)
        snapshots.write_snapshot(
            {name: D.rewritten_content(documents[name], blob) for name, _, blob, *_ in stores}
            | {index: D.retype_index(tables[index], index_type, pairs) for *_, index, _, index_type in stores}, folder)
    # a value that cannot be coerced is shown at its object; other rejects leave no objects to show
    readable = releases.filter(~F.exists("r.rejects", lambda x: x["reason"] != "coercion"))
    return readable.select("tbl", "doc_key", F.inline("r.objects")).select(
        "tbl", "doc_key", "path", "task_id", "keys", "rejected")


RELEASE_PATHS = ("phases[*].tasks[*]", "phases[*].tasks[*].pythonScript", "phases[*].tasks[*].tasks[*].pythonScript")
BACKUP_PATHS = ("pythonScript",)


def migrate_tasks_at_paths(spark: SparkSession, root: str) -> DataFrame:
    """Step 2 of the mapping on tasks without a script object and on scripts inside group tasks, too.

    The action runs on the objects at the given document paths. The rewritten
    documents and indexes are published only when no selected document is
    rejected; otherwise the run folder receives the list of rejected documents.
    One row per object.
    """
    paths = {"release_docs": RELEASE_PATHS, "archive_releases": RELEASE_PATHS, "task_backups": BACKUP_PATHS}
    # the paths are checked before any table is opened
    parsed = {name: tuple(map(K.document_path, texts)) for name, texts in paths.items()}
    task = dm.task_program([_action(_mapping(spark, root), 2)])
    objects, _ = dm.migrate_at_paths({n: df for n, df in _docs(spark, root).items() if n != "configurations"}, task,
                                     parsed, new_run_dir(spark, "task-paths"))
    return objects


def fused_task_migration(spark: SparkSession, root: str) -> DataFrame:
    """All task actions of the mapping, types only, in one pass per release."""
    program = dm.task_program(_mapping(spark, root), with_edits=False)
    # a rejected release is not rewritten, so none of its tasks change
    out = _rewrite_live(spark, root, program).filter(F.size("r.rejects") == 0)
    objs = out.select("ci_uid", F.inline("r.objects")).filter(~F.col("rejected"))
    per_obj = objs.groupBy("ci_uid", "phase_pos", "task_pos").agg(
        F.min_by("task_id", "step").alias("task_id"),
        F.min_by("old_type", "step").alias("old_type"),
        F.max_by("new_type", "step").alias("final_type"))
    return per_obj.filter(F.col("old_type") != F.col("final_type"))


def migrate_task_with_edits(spark: SparkSession, root: str) -> DataFrame:
    """Step 2 of the mapping with its five field edits on the selected releases."""
    program = dm.task_program([_action(_mapping(spark, root), 2)])
    out = _rewrite_live(spark, root, program)
    return out.select("ci_uid", F.inline("r.objects")).select(
        "ci_uid", "phase_pos", "task_pos", "task_id", "keys", "warnings", "rejected")


def coercion_preflight(spark: SparkSession, root: str) -> DataFrame:
    """Script objects whose retries value an integer rename would reject."""
    probe = E.prepare_edit("updateName", {"name": "retries", "newName": "retries",
                                          "valueDataType": "integer_value"})
    program = {1: Step(1, SCRIPT_TASK, None, PARENT, (probe,), "retries")}
    out = _rewrite_live(spark, root, program)
    objs = out.select("ci_uid", F.inline("r.objects"))
    return objs.filter(F.col("rejected")).select("ci_uid", "phase_pos", "task_pos", "task_id",
                                                 F.col("before").alias("value"))


ROW_KEYS = {"configurations": "ci_uid", "release_docs": "ci_uid", "task_index": "task_uid", "task_backups": "task_id",
            "archive_releases": "releaseid", "archive_task_index": "releaseid"}


def extract_test_repository(spark: SparkSession, root: str) -> DataFrame:
    """Write a small repository that shows every kind of value of every script field; list its rows."""
    folder = snapshots.write_snapshot(extract_examples(_docs(spark, root)), new_run_dir(spark, "rehearsal"))
    extracted = snapshots.read_snapshot(spark, folder)
    return dm.union([extracted[table].select(F.lit(table).alias("tbl"), F.col(key).cast("string").alias("row_key"))
                     for table, key in ROW_KEYS.items()])


# --------------------------------------------------------- whole mapping

def edit_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Every field edit of the document mapping skipped for an existing or missing key."""
    mapping = _mapping(spark, root)
    run = dm.run_document_mapping(_docs(spark, root), mapping, content=False)
    return run.edit_warnings()


def rejected_documents(spark: SparkSession, root: str) -> DataFrame:
    """Selected documents the document mapping cannot rewrite, per step."""
    mapping = _mapping(spark, root)
    run = dm.run_document_mapping(_docs(spark, root), mapping, content=False)
    return run.rejected_documents()


def preview_document_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Per action, matching configurations or live index rows; no document opened."""
    return dm.preview_document_mapping(_t(spark, root, "configurations"), _t(spark, root, "task_index"),
                                       _mapping(spark, root))


def migrate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole document mapping; publish only if nothing selected is rejected.

    Returns the per-step report with a ``published`` flag.
    """
    mapping = _mapping(spark, root)
    tables = _docs(spark, root)
    run = dm.run_document_mapping(tables, mapping, materialize=True, content=False)
    published = dm.publish_document_mapping(run, new_run_dir(spark, "documents"), tables)
    return run.report().withColumn("published", F.lit(published))


# Per-action counts on the unchanged tables, read from the stored mapping body.
PREVIEW_DOCUMENT_MAPPING_SQL = """
WITH acts AS (
  SELECT t.pos, t.a
  FROM mapping_files m, unnest(json_extract(m.body, '$.actions[*]')) WITH ORDINALITY AS t(a, pos)
  WHERE m.mapping_id = 201),
steps AS (
  SELECT row_number() OVER (ORDER BY coalesce(CAST(json_extract(a, '$.order') AS BIGINT), pos), pos) AS step,
         lower(json_extract_string(a, '$.type')) AS typ, lower(json_extract_string(a, '$.action')) AS act,
         json_extract_string(a, '$.properties.oldValue') AS old
  FROM acts)
SELECT step, typ || '.' || act AS action, old AS old_type,
  CASE WHEN typ = 'ci' THEN (SELECT count(*) FROM configurations WHERE ci_type = old)
       ELSE (SELECT count(*) FROM task_index WHERE task_type = old) END AS rows
FROM steps
"""
