"""Publishing a document mapping despite documents that it cannot rewrite.

A unit is what must migrate together: one configuration; one live release with
its backups and index rows; or one archived release with its index rows. A unit
with a rejected document is held back whole: all its rows keep their values,
index types included, so that a later run selects it again.

Which releases are opened is decided by the indexes alone. Leaving the index
rows of held-back releases out of the run thus leaves their documents as they
are, without joining the documents to the held-back keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remodel.actions import Mapping
from remodel.functions import kernels as K
from remodel.operators import documents as D
from remodel.plans import document_migration as dm
from remodel.operators.entities import compose_renames, lookup_column
from remodel.session import cut_lineage_all, spread
from remodel.sources import snapshots
from remodel.sources.snapshots import PART

# table -> (kind of unit, column with the unit's key)
UNITS = {
    "configurations": ("configuration", "ci_uid"),
    "release_docs": ("live", "ci_uid"),
    "task_backups": ("live", "ci_uid"),
    "task_index": ("live", "release_uid"),
    "archive_releases": ("archived", "releaseid"),
    "archive_task_index": ("archived", "releaseid"),
}
INDEX_TYPES = {"task_index": "task_type", "archive_task_index": "tasktype"}


@dataclass
class QuarantineRun:
    """A checked mapping: what happens to each selected document, and the keys held back."""

    tables: dict[str, DataFrame]
    mapping: Mapping
    checked: dm.DocumentRun
    held: dict[str, DataFrame]
    undo: bool = False

    def _held_keys(self, table: str) -> DataFrame:
        kind, key = UNITS[table]
        return self.held[kind].select(F.col("unit").alias(key))

    def free_rows(self, table: str, rows: DataFrame | None = None) -> DataFrame:
        """Rows of a table whose unit migrates."""
        rows = self.tables[table] if rows is None else rows
        return rows.join(self._held_keys(table), UNITS[table][1], "left_anti").select(*rows.columns)

    def held_rows(self, table: str) -> DataFrame:
        """Rows of a table whose unit is held back."""
        rows = self.tables[table]
        return rows.join(self._held_keys(table), UNITS[table][1], "left_semi").select(*rows.columns)

    def migrated_tables(self) -> dict[str, DataFrame]:
        """The six tables after the mapping, held-back units unchanged and marked in the column ``PART``."""
        split = ("configurations", *INDEX_TYPES)
        out = dm.run_document_mapping(self.tables | {t: self.free_rows(t) for t in split}, self.mapping).tables()
        for table, (kind, key) in UNITS.items():
            if table in split:
                marked = out[table].withColumn(PART, F.lit(False)).unionByName(
                    self.held_rows(table).withColumn(PART, F.lit(True)))
            else:
                keys = self.held[kind].select(F.col("unit").alias(key), F.array(F.lit(1)).alias("_steps"))
                marked = D.attach_steps(out[table], key, D.Selection(keys, keys.count())).withColumn(
                    PART, F.col("_steps").isNotNull()).drop("_steps")
            out[table] = marked
        return out

    def undo_records(self) -> dict[str, DataFrame]:
        """For each table, how to restore every migrated row, found by its keys and its value ``after`` the run.

        Holds the type the row had and, for a document, the difference to what
        it was. The run must have been checked with ``undo``.
        """
        renames = compose_renames([(old, new) for _, old, new in dm.renames_of(
            dm.task_program(self.mapping, with_edits=False))])
        types = list(D.step_lookup(dm.renames_of(dm.task_program(self.mapping, with_edits=False))))
        records = {}
        for table, type_col in INDEX_TYPES.items():
            rows = self.free_rows(table).filter(F.col(type_col).isin(types))
            records[table] = rows.select(*[c for c in rows.columns if c != type_col], F.col(type_col).alias("type"),
                                         lookup_column(F.col(type_col), renames).alias("after"))
        for table, (df, _) in self.checked.rewritten().items():
            rows = self.free_rows(table, df.filter("r.changed"))
            kept = [c for c in rows.columns if c not in ("r", "_steps", "ci_type")]
            old_type = F.col("ci_type") if "ci_type" in rows.columns else F.lit(None).cast("string")
            records[table] = rows.select(*kept, old_type.alias("type"), "r.after", F.col("r.undo").alias("patch"))
        return {f"undo_{table}": rows for table, rows in records.items()}

    def counts(self) -> DataFrame:
        """``(tbl, migrated, held_back, untouched)``: rows of each table."""
        checked = {name: df for name, (df, _) in self.checked.rewritten().items()}
        types = list(D.step_lookup(dm.renames_of(dm.task_program(self.mapping, with_edits=False))))
        parts = []
        for table, (_, key) in UNITS.items():
            if table in INDEX_TYPES:
                changed = self.tables[table].filter(F.col(INDEX_TYPES[table]).isin(types))
            else:
                changed = checked[table].filter(F.size("r.rejects") == 0)
                if table != "configurations":
                    changed = changed.filter(F.exists("r.objects", lambda o: ~o["rejected"]))
            for kind, rows in (("all", self.tables[table]), ("held_back", self.held_rows(table)),
                               ("migrated", self.free_rows(table, changed.select(key)))):
                parts.append(rows.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(table).alias("tbl"), F.lit(kind).alias("kind"), "n"))
        n = {kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
             for kind in ("all", "held_back", "migrated")}
        return dm.union(parts).groupBy("tbl").agg(
            n["migrated"].alias("migrated"), n["held_back"].alias("held_back"),
            (n["all"] - n["held_back"] - n["migrated"]).alias("untouched"))

    def publish(self, folder: str, onto: str | None = None) -> str:
        """Write the six tables, the table ``quarantine`` of rejected documents and the row counts as one snapshot.

        Rows of held-back units lie apart, for :func:`finish_migration`. A run
        that was checked with ``undo`` also leaves its undo records.
        """
        tables = self.migrated_tables() | {"quarantine": self.checked.rejects(), "summary": self.counts()}
        return snapshots.write_snapshot(tables | (self.undo_records() if self.undo else {}), folder,
                                        {"mapping": self.mapping.name}, onto)

    def field_changes(self) -> DataFrame:
        """Script objects per table, type before and after, field, and kind of change."""
        program = dm.task_program(self.mapping)
        lookup = D.step_lookup(dm.renames_of(program))
        steps = {kind: D.select_steps(D.steps_by_key(self.free_rows(index), UNITS[index][1], type_col, lookup))
                 for (index, type_col), kind in zip(INDEX_TYPES.items(), ("live", "archived"))}
        parts = []
        for name, key, blob, compressed, shape in (dm.LIVE_RELEASES, dm.BACKUPS, dm.ARCHIVE):
            kind = UNITS[name][0]
            index_key = "release_uid" if kind == "live" else "releaseid"
            docs = D.attach_steps(spread(self.tables[name]), key, steps[kind], steps_key=index_key,
                                  selected_only=True)
            changes = K.field_changes_column(program, shape, compressed)(F.col(blob), F.col("_steps"))
            parts.append(docs.select(changes.alias("changes"))
                         .select(F.lit(name).alias("tbl"), F.inline("changes")))
        return dm.union(parts).groupBy("tbl", "old_type", "new_type", "field", "change").agg(
            F.count(F.lit(1)).alias("objects"))


def check_mapping(tables: dict[str, DataFrame], mapping: Mapping, undo: bool = False) -> QuarantineRun:
    """Find what a document mapping does to each document and which units it must hold back."""
    checked = dm.run_document_mapping(tables, mapping, materialize=True, content=False, undo=undo)

    def rejected(df, key):
        return df.filter(F.size("r.rejects") > 0).select(F.col(key).alias("unit"))

    held = cut_lineage_all({
        "configuration": rejected(checked.configurations, "ci_uid").distinct(),
        "live": rejected(checked.release_docs, "ci_uid").union(rejected(checked.task_backups, "ci_uid")).distinct(),
        "archived": rejected(checked.archive_releases, "releaseid").distinct()})
    return QuarantineRun(tables, mapping, checked, held, undo)


def held_back_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The rows of a published run's held-back units, to be repaired."""
    return {table: snapshots.read_part(spark, folder, table, True) for table in UNITS}


def finish_migration(spark: SparkSession, folder: str, repaired: dict[str, DataFrame], mapping: Mapping,
                     new_folder: str) -> DataFrame:
    """Migrate the units that an earlier run held back, after their repair.

    ``repaired`` has all rows of those units (see :func:`held_back_tables`) in
    their present state. Only they are read, checked and written: the new
    snapshot takes the other rows from where the earlier one keeps them. Units
    that are still rejected stay held back. Returns, for each table, the rows
    ``migrated_before``, ``migrated_now``, ``held_back`` and ``untouched``.
    """
    # the run reads these tables several times
    run = check_mapping(cut_lineage_all(repaired), mapping)
    run.publish(new_folder, onto=folder)
    before = snapshots.read_snapshot(spark, folder)["summary"].select(
        "tbl", F.col("migrated").alias("migrated_before"), F.col("untouched").alias("untouched_before"))
    return before.join(snapshots.read_snapshot(spark, new_folder)["summary"], "tbl").select(
        "tbl", "migrated_before", F.col("migrated").alias("migrated_now"), "held_back",
        (F.col("untouched_before") + F.col("untouched")).alias("untouched"))


def undo_migration(spark: SparkSession, folder: str, new_folder: str) -> DataFrame:
    """Restore the tables of a published run from its undo records, as a new snapshot.

    Only the published tables and the undo records are read. Returns a row for
    each restored row: ``tbl``, ``doc_key``, ``type`` (NULL in tables without
    one) and ``json``, the restored document (NULL in index tables).
    """
    published = snapshots.read_snapshot(spark, folder)
    blobs = {name: (blob, compressed) for name, _, blob, compressed, _ in (dm.CONFIGS, dm.LIVE_RELEASES, dm.BACKUPS, dm.ARCHIVE)}
    rest, restored, columns = {}, {}, {}
    for table, (_, key) in UNITS.items():
        rows, records = published[table], published[f"undo_{table}"]
        columns[table] = rows.columns
        keys = [c for c in records.columns if c not in ("type", "after", "patch")]
        if table in INDEX_TYPES:
            # the types that the mapping leads to, one for each of its actions at most
            ends = [r.after for r in records.select("after").distinct().collect()]
            named = F.coalesce(F.col(INDEX_TYPES[table]).isin(ends), F.lit(False))
            rest[table], found = rows.filter(~named), rows.filter(named).withColumn("after", F.col(INDEX_TYPES[table]))
        else:
            touched = D.select_steps(records.select(key, F.array(F.lit(1)).alias("steps")).distinct())
            flagged = D.attach_steps(rows, key, touched)
            rest[table] = flagged.filter(F.col("_steps").isNull()).drop("_steps")
            found = flagged.filter(F.col("_steps").isNotNull()).drop("_steps").withColumn(
                "after", F.sha2(blobs[table][0], 256))
        # rows that are now equal may have been different: each takes one record
        turn = lambda order: F.row_number().over(Window.partitionBy(*keys, "after").orderBy(order))
        records = records.withColumn("_turn", turn("type" if table in INDEX_TYPES else "patch"))
        pairs = found.withColumn("_turn", turn("after")).join(
            records.withColumn("_restored", F.lit(True)), [*keys, "after", "_turn"], "left")
        if table in blobs:
            blob, compressed = blobs[table]
            back = K.restore_column()(F.when(F.col("_restored"), F.col(blob)), F.col("patch"), F.lit(compressed))
            pairs = pairs.filter("_restored").withColumn("_back", back).unionByName(
                pairs.filter("_restored is null").withColumn("_back", F.lit(None).cast(K.RESTORED)))
            pairs = pairs.withColumn(blob, F.coalesce("_back.content", blob)).withColumn("_json", F.col("_back.json"))
        type_col = INDEX_TYPES.get(table, "ci_type" if "ci_type" in rows.columns else None)
        if type_col:
            pairs = pairs.withColumn(type_col, F.when(F.col("_restored"), F.col("type")).otherwise(F.col(type_col)))
        restored[table] = pairs.drop("_back", "patch", "after", "_turn")
    restored = cut_lineage_all(restored)
    snapshots.write_snapshot({table: rest[table].select(columns[table]).unionByName(restored[table].select(columns[table]))
                              for table in UNITS}, new_folder)
    names = {"task_index": "task_uid", "task_backups": "task_id"}
    return dm.union([restored[table].filter("_restored").select(
        F.lit(table).alias("tbl"), F.col(names.get(table, key)).cast("string").alias("doc_key"), "type",
        (F.col("_json") if table in blobs else F.lit(None).cast("string")).alias("json"))
        for table, (_, key) in UNITS.items()])


def plugin_uses(spark: SparkSession, folder: str, plugin: str) -> DataFrame:
    """Where the tables of a snapshot still use a plugin's types (``<plugin>.<name>``).

    ``(tbl, place, type, uses)``: rows whose type column holds the type, and
    JSON objects at any depth of the documents. Documents that cannot be read
    may hide uses; they are counted under a NULL type.
    """
    tables = snapshots.read_snapshot(spark, folder)
    parts = []
    for table, column in {"configurations": "ci_type", **INDEX_TYPES}.items():
        name = F.col(column)
        in_plugin = name.startswith(f"{plugin}.") & ~F.substring(name, len(plugin) + 2, 2**31 - 1).contains(".")
        parts.append(tables[table].filter(in_plugin).select(
            F.lit(table).alias("tbl"), F.lit("column").alias("place"), name.alias("type"),
            F.lit(1).cast("bigint").alias("uses")))
    for table, _, blob, compressed, _ in (dm.CONFIGS, dm.LIVE_RELEASES, dm.BACKUPS, dm.ARCHIVE):
        types = spread(tables[table].select(blob)).select(
            K.plugin_types_column(compressed, plugin)(F.col(blob)).alias("t"))
        unread = F.array(F.struct(F.lit(None).cast("string").alias("type"), F.lit(1).cast("bigint").alias("uses")))
        parts.append(types.select(F.lit(table).alias("tbl"), F.lit("document").alias("place"),
                                  F.inline(F.when(F.col("t.error").isNotNull(), unread).otherwise(F.col("t.found")))))
    return dm.union(parts).groupBy("tbl", "place", "type").agg(F.sum("uses").alias("uses"))
