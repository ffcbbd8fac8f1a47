"""Running a document-layout mapping across the live and archive stores.

Configuration renames (``ci`` updates) retype the ``ci_type`` column and the
document's root ``type``. Task renames (``task`` updates) select releases,
backups and archived releases through their indexes, as left by the earlier
steps, retype and field-edit the script objects, and retype the index rows.
All steps are fused: each document table goes through its kernel once, with
the steps that select each row, and the result equals the sequential run.

The run's outputs (rewritten tables, per-step counts, skipped edits and
rejected documents) share one kernel pass per table. A migration publishes its
tables only when no selected document was rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.actions import CI, RELEASE, TASK, Mapping, MappingError, prepared_edits
from remodel.functions.kernels import Step, rewrite_column
from remodel.operators import documents as D
from remodel.operators.entities import compose_renames, lookup_column
from remodel.session import cut_lineage_all, spread

# (table, key column, document column, compressed, kernel shape)
LIVE_RELEASES = ("release_docs", "ci_uid", "content", True, "release")
BACKUPS = ("task_backups", "ci_uid", "content", True, "backup")
ARCHIVE = ("archive_releases", "releaseid", "releasejson", False, "release")
CONFIGS = ("configurations", "ci_uid", "content", True, "root")

REPORT_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("tbl", T.StringType()),
    T.StructField("rows_affected", T.LongType()), T.StructField("message", T.StringType())])


def _checked(mapping: Mapping) -> Mapping:
    if mapping.system_type != RELEASE:
        raise MappingError(None, f"not a document-layout mapping: {mapping.system_type!r}")
    return mapping.check()


def task_program(mapping_or_actions, with_edits: bool = True, probe: str | None = None
                 ) -> dict[int, Step]:
    """Step number -> :class:`Step` for every task action, edits parsed once."""
    actions = (mapping_or_actions.actions if isinstance(mapping_or_actions, Mapping)
               else mapping_or_actions)
    program = {}
    for act in actions:
        if act.type != TASK:
            continue
        program[act.step] = Step(act.step, act.arg("oldValue"), act.arg("newValue"),
                                 act.arg("taskParentType"),
                                 prepared_edits(act) if with_edits else (), probe)
    return program


def config_program(mapping: Mapping) -> dict[int, Step]:
    """Step number -> :class:`Step` for every configuration retype."""
    return {a.step: Step(a.step, a.arg("oldValue"), a.arg("newValue"))
            for a in mapping.actions if a.type == CI}


def renames_of(program: dict[int, Step]):
    """The ``(step, old, new)`` renames of a program, in step order."""
    return [(s, p.old_type, p.new_type) for s, p in sorted(program.items())]


@dataclass
class DocumentRun:
    """Kernel output per document table (``r`` struct) and the retyped indexes."""

    configurations: DataFrame
    release_docs: DataFrame
    task_backups: DataFrame
    archive_releases: DataFrame
    task_index: DataFrame
    archive_task_index: DataFrame
    index_before: DataFrame
    archive_before: DataFrame
    mapping: Mapping

    def rewritten(self) -> dict[str, tuple[DataFrame, tuple]]:
        return {"configurations": (self.configurations, CONFIGS),
                "release_docs": (self.release_docs, LIVE_RELEASES),
                "task_backups": (self.task_backups, BACKUPS),
                "archive_releases": (self.archive_releases, ARCHIVE)}

    def tables(self) -> dict[str, DataFrame]:
        """The migrated tables, ready to publish."""
        out = {name: D.rewritten_content(df, spec[2]) for name, (df, spec) in self.rewritten().items()}
        out["configurations"] = out["configurations"].withColumn(
            "ci_type", lookup_column(F.col("ci_type"),
                                     compose_renames([(p.old_type, p.new_type) for p in
                                                      config_program(self.mapping).values()])))
        out["task_index"] = self.task_index
        out["archive_task_index"] = self.archive_task_index
        return out

    def rejects(self) -> DataFrame:
        """``(tbl, doc_key, step, reason)`` for every selected document that cannot be rewritten."""
        parts = []
        for name, (df, spec) in self.rewritten().items():
            key = spec[1] if name != "task_backups" else "task_id"
            parts.append(df.select(F.lit(name).alias("tbl"), F.col(key).cast("string").alias("doc_key"),
                                   F.explode("r.rejects").alias("x"))
                         .select("tbl", "doc_key", "x.step", "x.reason"))
        return union(parts)

    def rejected_documents(self) -> DataFrame:
        """``(tbl, doc_key, step)`` of the rejects, once each although backup rows may repeat."""
        return self.rejects().select("tbl", "doc_key", "step").distinct()

    def edit_warnings(self) -> DataFrame:
        """One row per skipped field edit: the key existed (create) or was missing."""
        parts = []
        for name in ("release_docs", "task_backups", "archive_releases"):
            df, spec = self.rewritten()[name]
            w = df.select(F.lit(name).alias("tbl"), F.col(spec[1]).cast("string").alias("doc_key"),
                          F.explode("r.warnings").alias("w"))
            parts.append(w.select("tbl", "doc_key", F.col("w.task_id").alias("task_id"),
                                  F.col("w.step").alias("step"), F.col("w.edit").alias("edit"),
                                  F.col("w.field").alias("field"), F.col("w.reason").alias("reason")))
        return union(parts)

    def report(self) -> DataFrame:
        """Rows each step changes in each of its tables, 0 included: documents rewritten, index rows retyped."""
        spark = self.release_docs.sparkSession
        parts = []
        for name, (df, _spec) in self.rewritten().items():
            if name == "configurations":
                steps = df.filter(F.size("r.rejects") == 0).select(F.explode("_steps").alias("step"))
            else:
                steps = (df.filter(F.size("r.rejects") == 0)
                         .select(F.explode(F.array_distinct(F.transform(
                             F.filter("r.objects", lambda o: ~o["rejected"]), lambda o: o["step"])))
                             .alias("step")))
            parts.append(steps.groupBy("step").agg(F.count(F.lit(1)).alias("rows_affected"))
                         .withColumn("tbl", F.lit(name)))
        lookup = D.step_lookup(renames_of(task_program(self.mapping, with_edits=False)))
        for name, col, idx in (("task_index", "task_type", self.index_before),
                               ("archive_task_index", "tasktype", self.archive_before)):
            if lookup:
                parts.append(D.index_rows_by_step(idx, col, lookup).withColumn("tbl", F.lit(name)))
        task_tables = ("release_docs", "task_backups", "archive_releases", "task_index", "archive_task_index")
        steps = spark.createDataFrame(
            [(a.step, tbl, a.message) for a in self.mapping.actions
             for tbl in (task_tables if a.type == TASK else ("configurations",))],
            "step int, tbl string, message string")
        return steps.join(union(parts), ["step", "tbl"], "left").select(
            "step", "tbl", F.coalesce("rows_affected", F.lit(0)).alias("rows_affected"), "message")


def union(parts: list[DataFrame]) -> DataFrame:
    """All rows of several frames with the same columns."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_document_mapping(tables: dict[str, DataFrame], mapping: Mapping, with_edits: bool = True,
                         materialize: bool = False, content: bool = True, undo: bool = False) -> DocumentRun:
    """Fuse every action of a checked mapping into one kernel pass per table.

    ``tables`` holds the six document-layout tables. With ``materialize`` the
    kernel outputs are checkpointed, so the tables, report, warnings and
    rejects derived from them do not run the kernels again. Without ``content``
    the run serves for reports only and holds no documents; with ``undo`` it
    holds how to restore each of them.
    """
    mapping = _checked(mapping)
    tasks = task_program(mapping, with_edits)
    configs = config_program(mapping)
    lookup = D.step_lookup(renames_of(tasks))
    # Each selection is written once; releases and backups share the live one.
    live_steps = D.select_steps(D.steps_by_key(tables["task_index"], "release_uid", "task_type", lookup))
    archive_steps = D.select_steps(D.steps_by_key(tables["archive_task_index"], "releaseid", "tasktype",
                                                  lookup))

    def kernel(df, spec, steps, program, steps_key=None):
        _name, key, blob, compressed, shape = spec
        return D.rewrite_documents(df, key, blob, steps, program, shape, compressed, steps_key, content, undo)

    config_lookup = D.step_lookup(renames_of(configs))
    cfg = spread(tables["configurations"])
    if config_lookup:
        cfg_steps = cfg.withColumn("_steps", F.try_element_at(D.lookup_map(config_lookup), F.col("ci_type")))
    else:
        cfg_steps = cfg.withColumn("_steps", F.lit(None).cast("array<int>"))
    if not content:
        cfg_steps = cfg_steps.filter(F.col("_steps").isNotNull())
    cfg_out = cfg_steps.withColumn("r", rewrite_column(configs, "root", True, content, undo)(
        F.when(F.col("_steps").isNotNull(), F.col("content")), F.col("_steps")))
    if not content:
        cfg_out = cfg_out.drop("content")

    outputs = {
        "configurations": cfg_out,
        "release_docs": kernel(tables["release_docs"], LIVE_RELEASES, live_steps, tasks,
                               steps_key="release_uid"),
        "task_backups": kernel(tables["task_backups"], BACKUPS, live_steps, tasks,
                               steps_key="release_uid"),
        "archive_releases": kernel(tables["archive_releases"], ARCHIVE, archive_steps, tasks),
    }
    if materialize:
        outputs = cut_lineage_all(outputs)
    run = DocumentRun(
        **outputs,
        task_index=D.retype_index(tables["task_index"], "task_type",
                                  [(p.old_type, p.new_type) for _, p in sorted(tasks.items())]),
        archive_task_index=D.retype_index(tables["archive_task_index"], "tasktype",
                                          [(p.old_type, p.new_type) for _, p in sorted(tasks.items())]),
        index_before=tables["task_index"],
        archive_before=tables["archive_task_index"],
        mapping=mapping,
    )
    return run


def publish_document_mapping(run: DocumentRun, folder: str, tables: dict[str, DataFrame] | None = None) -> bool:
    """Publish the migrated tables and the report only when no selected document is rejected.

    For a run without content, ``tables`` are the tables it was made from. They
    are then rewritten straight into the snapshot, so documents are written once.

    Otherwise only the list of rejected documents is written, to
    ``<folder>/rejected``, and the folder gets no completion marker. Returns
    True when the snapshot was published.
    """
    from remodel.sources.snapshots import write_snapshot
    rejected = run.rejected_documents()
    if not rejected.isEmpty():
        rejected.write.mode("errorifexists").parquet(f"{folder}/rejected")
        return False
    migrated = (run if tables is None else run_document_mapping(tables, run.mapping)).tables()
    write_snapshot(migrated | {"report": run.report()}, folder, {"mapping": run.mapping.name})
    return True


def migrate_at_paths(tables: dict[str, DataFrame], program: dict[int, Step], paths: dict[str, tuple],
                     folder: str) -> tuple[DataFrame, bool]:
    """Run task actions on the objects at ``paths`` of each document table.

    Documents are selected by the indexes, as for any task action. Publishes the
    three document tables and both indexes to ``folder``, or only the list of
    rejected documents when there are any. Returns one row per object reached
    whose type a step names (``tbl``, ``doc_key``, ``place``, ``keys``,
    ``rejected``) and whether the tables were published.
    """
    lookup = D.step_lookup(renames_of(program))
    live = D.select_steps(D.steps_by_key(tables["task_index"], "release_uid", "task_type", lookup))
    archived = D.select_steps(D.steps_by_key(tables["archive_task_index"], "releaseid", "tasktype", lookup))
    specs = {spec[0]: spec for spec in (LIVE_RELEASES, BACKUPS, ARCHIVE)}

    def rewritten(content: bool) -> dict[str, DataFrame]:
        return {name: D.rewrite_documents(
            tables[name], key, blob, archived if name == "archive_releases" else live,
            {k: replace(step, paths=paths[name]) for k, step in program.items()}, "paths", compressed,
            steps_key="releaseid" if name == "archive_releases" else "release_uid", content=content)
            for name, key, blob, compressed, _ in specs.values()}

    checked = cut_lineage_all(rewritten(content=False))
    documents = union([df.select(F.lit(name).alias("tbl"), F.col(
        "task_id" if name == "task_backups" else specs[name][1]).cast("string").alias("doc_key"), "r")
        for name, df in checked.items()])
    rejects = documents.select("tbl", "doc_key", F.inline("r.rejects"))
    published = rejects.isEmpty()
    if not published:
        rejects.write.parquet(f"{folder}/rejected")
    else:
        from remodel.sources.snapshots import write_snapshot
        pairs = [(old, new) for _, old, new in renames_of(program)]
        write_snapshot({name: D.rewritten_content(df, specs[name][2]) for name, df in rewritten(content=True).items()}
                       | {"task_index": D.retype_index(tables["task_index"], "task_type", pairs),
                          "archive_task_index": D.retype_index(tables["archive_task_index"], "tasktype", pairs)}, folder)
    # a value that cannot be coerced is shown at its object; other rejects leave no objects to show
    readable = documents.filter(~F.exists("r.rejects", lambda x: x["reason"] != "coercion"))
    return readable.select("tbl", "doc_key", F.inline("r.objects")).select(
        "tbl", "doc_key", F.col("path").alias("place"), "keys", "rejected"), published


def preview_document_mapping(configurations: DataFrame, task_index: DataFrame, mapping: Mapping
                             ) -> DataFrame:
    """Per action, the configurations or live index rows it matches, unchanged data,
    no document opened: one grouped count per table joined to the action list."""
    mapping = _checked(mapping)
    spark = configurations.sparkSession
    plan = spark.createDataFrame(
        [(a.step, a.kind, a.arg("oldValue"), "configurations" if a.type == CI else "task_index")
         for a in mapping.actions], "step int, action string, old_type string, tbl string")
    olds = [a.arg("oldValue") for a in mapping.actions]
    cfg = (configurations.filter(F.col("ci_type").isin(olds)).groupBy(F.col("ci_type").alias("old_type"))
           .agg(F.count(F.lit(1)).alias("n")).withColumn("tbl", F.lit("configurations")))
    idx = (task_index.filter(F.col("task_type").isin(olds)).groupBy(F.col("task_type").alias("old_type"))
           .agg(F.count(F.lit(1)).alias("n")).withColumn("tbl", F.lit("task_index")))
    counts = cfg.unionByName(idx)
    return plan.join(counts, ["tbl", "old_type"], "left").select(
        "step", "action", "old_type", F.coalesce("n", F.lit(0)).alias("rows"))
