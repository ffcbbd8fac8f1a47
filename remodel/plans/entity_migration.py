"""Running an entity-layout mapping: items and their properties.

Actions run in sorted order, each on the result of the earlier ones, and the
whole mapping is checked first, so a bad action or constant fails before any
job. The mapping is compiled rather than replayed table by table: since every
action matches on a type (and a property name), the fate of every row follows
from its starting type and name, so two grouped counts fix the exact per-step
report and all id offsets, and the final tables are one pass each (see
:func:`run_entity_mapping`).

The classic preview, which counts each action on the unchanged tables and so
misjudges steps that depend on earlier ones, is :func:`preview_entity_mapping`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.actions import CI, DEPLOY, PROPERTY, Mapping, MappingError
from remodel.operators import entities as ops
from remodel.operators.ids import assign_ids
from remodel.session import BROADCAST_ROWS, cut_lineage

REPORT_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("tbl", T.StringType()),
    T.StructField("rows_affected", T.LongType()), T.StructField("message", T.StringType())])


@dataclass
class _Items:
    """A cohort of items that share one type history from their birth on.

    Stored items form one cohort per starting type a mapping names (all other
    items, and those without a type, form an inert cohort no action matches);
    the copies made by one copy step form one more cohort.
    """

    type: str | None
    alive: bool
    size: int
    lo: int | None
    hi: int | None
    start_type: str | None = None      # stored items: the type they start with
    rows: DataFrame | None = None      # copies: their rows, ids assigned


@dataclass
class _Props:
    """Property rows that share an owner cohort and a current name.

    ``name`` None stands for the names no action mentions; they never match.
    """

    owner: int | None                  # index into the cohorts; None: no action reaches them
    name: str | None
    alive: bool
    size: int
    lo: int | None
    hi: int | None
    key: tuple | None = None           # stored rows: (owner start type, original name)
    added: int | None = None           # added rows: index into the added tables


@dataclass
class EntityRun:
    """The migrated items and properties and the exact per-step report."""

    entities: DataFrame | None
    properties: DataFrame | None
    report: list = field(default_factory=list)   # (step, tbl, rows_affected, message)

    def report_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.report, REPORT_SCHEMA)


def _checked(mapping: Mapping) -> Mapping:
    if mapping.system_type != DEPLOY:
        raise MappingError(None, f"not an entity-layout mapping: {mapping.system_type!r}")
    return mapping.check()


def _named(mapping: Mapping) -> tuple[list, list]:
    types, names = set(), set()
    for a in mapping.actions:
        for key in ("oldValue", "newValue", "ciName"):
            if a.type == CI and a.arg(key) is not None:
                types.add(a.arg(key))
        if a.type == PROPERTY:
            types.add(a.arg("ciName"))
            for key in ("oldValue", "newValue", "propertyName"):
                if a.arg(key) is not None:
                    names.add(a.arg(key))
    return sorted(types), sorted(names)


def _span(groups) -> tuple:
    los = [g.lo for g in groups if g.lo is not None]
    his = [g.hi for g in groups if g.hi is not None]
    return (min(los) if los else None, max(his) if his else None)


def _next(groups) -> int:
    """``max(id) + 1`` over the live groups, 0 when there are none."""
    his = [g.hi for g in groups if g.alive and g.hi is not None and g.size]
    return max(his) + 1 if his else 0


def run_entity_mapping(entities: DataFrame, properties: DataFrame, mapping: Mapping,
                       materialize: bool = True, report_only: bool = False) -> EntityRun:
    """Apply every action of a checked mapping; returns final tables and report.

    Every action matches on a type, and an item's type after any number of
    steps depends only on the type it started with (or, for a copy, on the
    step that made it). So the mapping is first played on a small model: one
    cohort per starting type the mapping names, one per copy step, and groups
    of property rows per (owner cohort, name). Two grouped counts over the
    tables size the cohorts; the report and every id offset follow from them
    exactly, without touching the tables again.

    The final tables are then one pass each: items take their final type by a
    ``CASE`` on the starting type and deleted cohorts are filtered out;
    property rows are joined once to their owner's starting type (only items
    of named types take part) and renamed or dropped by ``CASE``. Copies and
    added rows are numbered with :func:`assign_ids`; with ``materialize`` the
    copies, which later steps may read again, are written as tables in the
    shared folder instead of being recomputed. With ``report_only`` only the
    model is played: no row is built or numbered, nothing is written, and the
    run has no tables.
    """
    mapping = _checked(mapping)
    types, names = _named(mapping)
    keep = cut_lineage if materialize else (lambda df: df)
    ent_cols, prop_cols = entities.columns, properties.columns

    start_class = F.when(F.col("ci_type").isin(types), F.col("ci_type"))
    hist = (entities.groupBy(start_class.alias("t"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"))
            .collect())
    items = [_Items(r["t"], True, r["n"], r["lo"], r["hi"], start_type=r["t"]) for r in hist]
    cohort_of = {r["t"]: i for i, r in enumerate(hist) if r["t"] is not None}

    owners = entities.filter(F.col("ci_type").isin(types)).select(
        F.col("id").alias("ci_id"), F.col("ci_type").alias("_owner_type"))
    # The grouped count tells exactly how many items of named types there are:
    # broadcast them to the property scan only when that count is small.
    if sum(c.size for c in items if c.start_type is not None) <= BROADCAST_ROWS:
        owners = F.broadcast(owners)
    deletes_items = any((a.type, a.action) == (CI, "delete") for a in mapping.actions)
    needs_owner = deletes_items or any(a.type == PROPERTY and a.action != "create" for a in mapping.actions)
    props: list[_Props] = []
    if needs_owner:
        phist = (_owned(properties, owners, names, deletes_items)
                 .groupBy("_owner_type", "nm")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"))
                 .collect())
        for r in phist:
            props.append(_Props(cohort_of.get(r["_owner_type"]), r["nm"], True, r["n"], r["lo"], r["hi"],
                                key=(r["_owner_type"], r["nm"])))
    elif any((a.type, a.action) == (PROPERTY, "create") for a in mapping.actions):
        r = properties.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"),
                           F.max("id").alias("hi")).first()
        props.append(_Props(None, None, True, r["n"], r["lo"], r["hi"], key=(None, None)))

    added_tables: list[DataFrame] = []
    report = []

    def of_type(t):
        return [i for i, c in enumerate(items) if c.alive and c.type is not None and c.type == t]

    def rows_of(i, cols):
        c = items[i]
        base = entities.filter(F.col("ci_type") == F.lit(c.start_type)) if c.rows is None else c.rows
        return base.select(*cols)

    def matching_props(ci_type, name):
        hits = set(of_type(ci_type))
        return [p for p in props if p.alive and p.owner in hits and p.name is not None and p.name == name]

    for act in mapping.actions:
        kind = (act.type, act.action)
        if kind == (CI, "update"):
            src = of_type(act.arg("oldValue"))
            for i in src:
                items[i].type = act.arg("newValue")
            report.append((act.step, "entities", sum(items[i].size for i in src), act.message))
        elif kind == (CI, "copy"):
            src = of_type(act.arg("oldValue"))
            n = sum(items[i].size for i in src)
            if n and report_only:
                items.append(_Items(act.arg("newValue"), True, n, None, None))
            elif n:
                start = _next(items)
                lo, hi = _span([items[i] for i in src])
                union = rows_of(src[0], ent_cols)
                for i in src[1:]:
                    union = union.unionByName(rows_of(i, ent_cols))
                suffix = act.arg("newNameSuffix")
                numbered = assign_ids(union.withColumnRenamed("id", "source_id"), "source_id", start, "id",
                                      stats=(lo, hi, n))
                copies = keep(numbered
                              .withColumn("name", F.concat(F.col("name"), F.lit(suffix)))
                              .withColumn("path", F.concat(F.col("path"), F.lit(suffix)))
                              .withColumn("ci_type", F.lit(act.arg("newValue")))
                              .select(*ent_cols))
                items.append(_Items(act.arg("newValue"), True, n, start, start + n - 1, rows=copies))
            report.append((act.step, "entities", n, act.message))
        elif kind == (CI, "delete"):
            src = set(of_type(act.arg("ciName")))
            n_props = 0
            for p in props:
                if p.alive and p.owner in src:
                    p.alive = False
                    n_props += p.size
            for i in src:
                items[i].alive = False
            report.append((act.step, "ci_properties", n_props, act.message))
            report.append((act.step, "entities", sum(items[i].size for i in src), act.message))
        elif kind == (PROPERTY, "create"):
            src = of_type(act.arg("ciName"))
            n = sum(items[i].size for i in src)
            if n and report_only:
                props += [_Props(i, act.arg("propertyName"), True, items[i].size, None, None) for i in src]
            elif n:
                start = _next(props)
                lo, hi = _span([items[i] for i in src])
                union = rows_of(src[0], [F.col("id").alias("ci_id")]).withColumn("_owner", F.lit(src[0]))
                for i in src[1:]:
                    union = union.unionByName(rows_of(i, [F.col("id").alias("ci_id")])
                                              .withColumn("_owner", F.lit(i)))
                numbered = assign_ids(union, "ci_id", start, "id", stats=(lo, hi, n))
                # Added rows are read once, by the final union, so they stay a
                # plan: their numbering is deterministic if a task is retried.
                added = numbered.select(
                    "id", "ci_id", "_owner",
                    *ops.property_value_columns(act.arg("propertyName"), act.properties))
                added_tables.append(added)
                spans = {src[0]: (start, start + n - 1)} if len(src) == 1 else {
                    r["_owner"]: (r["lo"], r["hi"]) for r in
                    added.groupBy("_owner").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect()}
                for i in src:
                    lo_i, hi_i = spans.get(i, (None, None))
                    props.append(_Props(i, act.arg("propertyName"), True, items[i].size, lo_i, hi_i,
                                        added=len(added_tables) - 1))
            report.append((act.step, "ci_properties", n, act.message))
        elif kind == (PROPERTY, "update"):
            hits = matching_props(act.arg("ciName"), act.arg("oldValue"))
            for p in hits:
                p.name = act.arg("newValue")
            report.append((act.step, "ci_properties", sum(p.size for p in hits), act.message))
        elif kind == (PROPERTY, "delete"):
            hits = matching_props(act.arg("ciName"), act.arg("propertyName"))
            for p in hits:
                p.alive = False
            report.append((act.step, "ci_properties", sum(p.size for p in hits), act.message))

    if report_only:
        return EntityRun(None, None, report)
    return EntityRun(_final_items(entities, items, ent_cols),
                     _final_props(properties, owners, props, added_tables, prop_cols, deletes_items),
                     report)


def _owned(properties: DataFrame, owners: DataFrame, names: list, all_rows: bool) -> DataFrame:
    """``id`` of every property row with its owner's named type and its own name ``nm``, if that is named.

    Unless items are deleted, which takes ``all_rows`` of their properties along,
    rows of other names can't change: they are counted without looking up their owner.
    """
    rows = properties.select("id", "ci_id", F.when(F.col("name").isin(names), F.col("name")).alias("nm"))
    if all_rows:
        return rows.join(owners, "ci_id", "left")
    named = rows.filter(F.col("nm").isNotNull()).join(owners, "ci_id", "left").select("id", "_owner_type", "nm")
    return named.unionByName(rows.filter(F.col("nm").isNull()).select(
        "id", F.lit(None).cast("string").alias("_owner_type"), "nm"))


def _final_items(entities: DataFrame, items: list, cols: list) -> DataFrame:
    """Stored items retyped by a CASE on their starting type, deleted cohorts
    filtered out, and the live copies appended."""
    stored = [c for c in items if c.rows is None and c.start_type is not None]
    moved = {c.start_type: c.type for c in stored if c.alive and c.type != c.start_type}
    dead = [c.start_type for c in stored if not c.alive]
    out = entities
    if dead:
        out = out.filter(~F.coalesce(F.col("ci_type").isin(dead), F.lit(False)))
    out = out.withColumn("ci_type", ops.lookup_column(F.col("ci_type"), moved)).select(*cols)
    for c in items:
        if c.rows is not None and c.alive:
            out = out.unionByName(c.rows.withColumn("ci_type", F.lit(c.type)).select(*cols))
    return out


def _final_props(properties: DataFrame, owners: DataFrame, props: list, added: list,
                 cols: list, deletes_items: bool) -> DataFrame:
    """Stored rows renamed or dropped by their (owner start type, name) group,
    and the live added rows appended.

    Stored rows are joined to their owner's starting type only when some group
    of them changes, and only items of named types take part in that join.
    Unless all rows of a deleted type go, rows with other names skip it.
    """
    stored = [p for p in props if p.key is not None and p.key[0] is not None]
    renamed = [p for p in stored if p.alive and p.name != p.key[1]]
    dead = [p for p in stored if not p.alive]
    out, apart = properties, None
    if renamed or dead:
        owner_types = {p.key[0] for p in stored}
        # without deleted items, only rows of named properties were grouped by owner: no type loses all its rows
        all_dead = sorted(t for t in owner_types if deletes_items
                          and all(not p.alive for p in stored if p.key[0] == t))
        pair_dead = [p.key for p in dead if p.key[0] not in all_dead]
        if not all_dead:
            changed = sorted({p.key[1] for p in renamed} | {n for _, n in pair_dead})
            named = F.coalesce(F.col("name").isin(changed), F.lit(False))
            out, apart = properties.filter(named), properties.filter(~named)
        out = out.join(owners, "ci_id", "left")
        gone = F.coalesce(F.col("_owner_type").isin(all_dead), F.lit(False)) if all_dead else F.lit(False)
        for t, n in pair_dead:
            gone = gone | F.coalesce((F.col("_owner_type") == F.lit(t)) & (F.col("name") == F.lit(n)),
                                     F.lit(False))
        name = None
        for p in renamed:
            hit = (F.col("_owner_type") == F.lit(p.key[0])) & (F.col("name") == F.lit(p.key[1]))
            name = F.when(hit, F.lit(p.name)) if name is None else name.when(hit, F.lit(p.name))
        out = out.filter(~gone)
        if name is not None:
            out = out.withColumn("name", name.otherwise(F.col("name")))
    out = out.select(*cols)
    if apart is not None:
        out = out.unionByName(apart.select(*cols))
    for k, table in enumerate(added):
        groups = [p for p in props if p.added == k]
        alive = [p for p in groups if p.alive]
        if not alive:
            continue
        rows = table.filter(F.col("_owner").isin([p.owner for p in alive]))
        name = None
        for p in alive:
            hit = F.col("_owner") == F.lit(p.owner)
            name = F.when(hit, F.lit(p.name)) if name is None else name.when(hit, F.lit(p.name))
        rows = rows.withColumn("name", name.otherwise(F.col("name")))
        out = out.unionByName(rows.select(*cols), allowMissingColumns=True)
    return out


def preview_entity_mapping(entities: DataFrame, properties: DataFrame, mapping: Mapping
                           ) -> DataFrame:
    """Rows each action matches on the unchanged tables, changing nothing.

    One grouped count per table answers every action at once: items per type,
    and property rows per (item type, name). The action list is joined to them.
    Only the types and names that the mapping names are read.
    """
    mapping = _checked(mapping)
    spark = entities.sparkSession
    rows = []
    for act in mapping.actions:
        if act.type == CI:
            ci_type = act.arg("oldValue") if act.action in ("update", "copy") else act.arg("ciName")
            rows.append((act.step, act.kind, "entities", ci_type, None, act.message))
        elif act.action == "create":
            rows.append((act.step, act.kind, "entities", act.arg("ciName"), None, act.message))
        else:
            name = act.arg("oldValue") if act.action == "update" else act.arg("propertyName")
            rows.append((act.step, act.kind, "ci_properties", act.arg("ciName"), name, act.message))
    plan = spark.createDataFrame(rows, "step int, action string, tbl string, ci_type string, "
                                       "name string, message string")
    item_types = sorted({r[3] for r in rows if r[2] == "entities"})
    owner_types = sorted({r[3] for r in rows if r[2] == "ci_properties"})
    names = sorted({r[4] for r in rows if r[2] == "ci_properties"})
    item_counts = (entities.filter(F.col("ci_type").isin(item_types)).groupBy("ci_type")
                   .agg(F.count(F.lit(1)).alias("n")).withColumn("tbl", F.lit("entities")))
    owners = entities.filter(F.col("ci_type").isin(owner_types)).select(F.col("id").alias("ci_id"), "ci_type")
    prop_counts = (properties.filter(F.col("name").isin(names)).join(owners, "ci_id")
                   .groupBy("ci_type", "name").agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("tbl", F.lit("ci_properties")))
    ents_side = plan.filter(F.col("tbl") == "entities").join(item_counts, ["tbl", "ci_type"], "left")
    props_side = plan.filter(F.col("tbl") == "ci_properties").join(
        prop_counts, ["tbl", "ci_type", "name"], "left")
    cols = ["step", "action", F.coalesce("n", F.lit(0)).alias("rows"), "message"]
    return ents_side.select(*cols).unionByName(props_side.select(*cols))


def type_counts_by_step(entities: DataFrame, pairs) -> tuple[list, list]:
    """For a list of type renames: items matching each step on the unchanged
    data, and items matching it once all earlier steps have run.

    Both come from one histogram of the input types: an item's type at step k
    depends only on its starting type, so the applied count sums the starting
    types whose trajectory holds ``old`` at step k.
    """
    olds = sorted({old for old, _ in pairs} | {new for _, new in pairs})
    hist = {r["ci_type"]: r["n"] for r in
            entities.filter(F.col("ci_type").isin(olds)).groupBy("ci_type")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    preview, applied = [], []
    current = {t: t for t in hist}
    for old, new in pairs:
        preview.append(hist.get(old, 0))
        applied.append(sum(hist[t] for t, now in current.items() if now == old))
        current = {t: (new if now == old else now) for t, now in current.items()}
    return preview, applied


def publish_entity_mapping(entities: DataFrame, properties: DataFrame, mapping: Mapping,
                           folder: str) -> str:
    """Check, run and publish a mapping as a new snapshot folder.

    The folder gets ``entities``, ``ci_properties`` and the per-step ``report``;
    its completion marker is written last. Inputs are never modified.
    """
    from remodel.sources.snapshots import write_snapshot
    run = run_entity_mapping(entities, properties, mapping)
    spark = entities.sparkSession
    return write_snapshot({"entities": run.entities, "ci_properties": run.properties,
                           "report": run.report_frame(spark)}, folder,
                          {"mapping": mapping.name})


def group_counts(entities: DataFrame, properties: DataFrame) -> DataFrame:
    """Rows per item type, and property rows per (owning item's type, name).

    Orphan property rows and items without a type fall in the NULL type group.
    """
    items = entities.groupBy("ci_type").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("entities").alias("tbl"), "ci_type", F.lit(None).cast("string").alias("name"), "rows")
    owners = entities.select(F.col("id").alias("ci_id"), "ci_type")
    props = (properties.select("ci_id", "name").join(owners, "ci_id", "left")
             .groupBy("ci_type", "name").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("ci_properties").alias("tbl"), "ci_type", "name", "rows"))
    return items.unionByName(props)
