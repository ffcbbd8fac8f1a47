"""Ready-to-run read-only audits of the document layout, to plan and check mappings.

Each job takes ``(spark, root)`` with ``root`` the export folder. Documents are
opened by one kernel pass per table; everything after the kernel (explodes,
groupings, joins, distinct counts) is Catalyst.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remodel.functions import kernels as K
from remodel.plans.rehearsal import SERVER_PATTERN
from remodel.session import cut_lineage, spread
from remodel.sources.tables import read_table

OLD_PLUGIN = "legacy"


def flattened_tasks(releases: DataFrame, compressed: bool = True, key: str = "ci_uid",
                    blob: str = "content") -> DataFrame:
    """One row per task of every decodable release, first level and one below."""
    listed = spread(releases).select(key, K.tasks_column(compressed)(F.col(blob)).alias("t"))
    return listed.select(key, F.inline("t.tasks"))


def flatten_release_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Every task of the live releases, with its position and effective type."""
    rows = flattened_tasks(read_table(spark, root, "release_docs"))
    return rows.select("ci_uid", "phase_pos", "task_pos", "sub_pos", "task_id", "task_type",
                       "has_script")


def rebuilt_index(releases: DataFrame, compressed: bool = True, key: str = "ci_uid",
                  blob: str = "content", out_key: str = "release_uid") -> DataFrame:
    """A task index as the documents state it: one row per (release, task id),
    the first occurrence in document order winning."""
    rows = flattened_tasks(releases, compressed, key, blob).filter(F.col("task_id").isNotNull())
    order = F.struct("phase_pos", "task_pos", F.coalesce("sub_pos", F.lit(0)).alias("s"))
    return (rows.groupBy(F.col(key).alias(out_key), "task_id")
            .agg(F.min_by("task_type", order).alias("task_type")))


def rebuild_task_index(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the live task index from the release documents themselves."""
    return rebuilt_index(read_table(spark, root, "release_docs"))


def _mismatch(docs: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Full comparison of an index with the index the documents state."""
    # a task or an index row may be there without a type, so presence is marked apart
    docs = docs.withColumnRenamed("task_type", "doc_type").withColumn("in_doc", F.lit(True))
    joined = docs.join(index.withColumn("in_index", F.lit(True)), [key, "task_id"], "full_outer")
    problem = (F.when(F.col("in_index").isNull(), F.lit("unindexed"))
               .when(F.col("in_doc").isNull(), F.lit("no_document"))
               .when(~F.col("index_type").eqNullSafe(F.col("doc_type")), F.lit("type_differs")))
    return (joined.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select(key, "task_id", "problem", "index_type", "doc_type"))


def index_document_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Where the live index and the release documents disagree."""
    docs = rebuilt_index(read_table(spark, root, "release_docs"))
    index = (read_table(spark, root, "task_index").groupBy("release_uid", "task_id")
             .agg(F.min("task_type").alias("index_type")))
    return _mismatch(docs, index, "release_uid")


def archive_index_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Where the archive index and the archived release documents disagree.

    The archive index alone decides which archived releases a task action
    rewrites, exactly as the live index does for live releases; repeated index
    rows count once.
    """
    docs = rebuilt_index(read_table(spark, root, "archive_releases"), compressed=False,
                         key="releaseid", blob="releasejson", out_key="releaseid")
    index = (read_table(spark, root, "archive_task_index").groupBy("releaseid", "task_id")
             .agg(F.min("tasktype").alias("index_type")))
    return _mismatch(docs, index, "releaseid")


def nested_task_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per type, the tasks nested in group tasks that task actions do not edit."""
    rows = flattened_tasks(read_table(spark, root, "release_docs")).filter(F.col("sub_pos").isNotNull())
    return rows.groupBy("task_type").agg(F.count(F.lit(1)).alias("nested_tasks"),
                                         F.count_distinct("ci_uid").alias("releases"))


def document_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Fields of first-level script objects per task type and JSON kind."""
    rows = (flattened_tasks(read_table(spark, root, "release_docs"))
            .filter(F.col("sub_pos").isNull() & F.col("script_type").isNotNull()))
    fields = rows.select(F.col("script_type").alias("task_type"), F.inline("fields"))
    return fields.groupBy("task_type", "field", "kind").agg(F.count(F.lit(1)).alias("objects"))


def suggested_replacements(objects: DataFrame, plugin: str) -> DataFrame:
    """Compare each type of a plugin with every type outside it by their fields.

    ``objects`` has a ``script_type`` and its ``fields`` for each script object.
    ``similarity`` is the sum of the smaller shares of objects with each field
    over the sum of the larger ones. The types of one plugin are few: their
    profiles are collected and set against each other type's.
    """
    seen = objects.select("script_type", F.explode_outer(F.filter(
        "fields", lambda f: ~f["field"].isin("id", "type"))["field"]).alias("field"))
    totals = objects.groupBy("script_type").agg(F.count(F.lit(1)).alias("objects"))
    profiles = (seen.groupBy("script_type", "field").agg(F.count(F.lit(1)).alias("n")).join(totals, "script_type")
                .groupBy("script_type").agg(F.sort_array(F.collect_list(F.when(
                    F.col("field").isNotNull(), F.struct("field", (F.col("n") / F.col("objects")).alias("share"))))).alias("shares")))
    profiles = cut_lineage(profiles)
    of_plugin = F.regexp_extract("script_type", r"(?s)^(.*)\.[^.]*$", 1) == F.lit(plugin)
    old = profiles.filter(of_plugin).withColumnsRenamed({"script_type": "old_type", "shares": "old"}).toArrow().to_pylist()
    pairs = profiles.filter(~of_plugin).withColumnsRenamed({"script_type": "new_type", "shares": "new"}).withColumn(
        "o", F.explode(F.from_json(F.lit(json.dumps(old)), "array<struct<old_type:string,old:array<struct<field:string,share:double>>>>")))
    names = lambda shares: F.transform(shares, lambda s: s["field"])
    total = lambda shares: F.aggregate(shares, F.lit(0.0), lambda t, s: t + s["share"])
    old_names, new_names = names(F.col("o.old")), names(F.col("new"))
    other = F.map_from_entries("new")
    smaller = F.aggregate("o.old", F.lit(0.0), lambda t, s: t + F.least(
        s["share"], F.coalesce(F.try_element_at(other, s["field"]), F.lit(0.0))))
    larger = total(F.col("o.old")) + total(F.col("new")) - smaller
    return pairs.select(
        "o.old_type", "new_type", F.when(larger > 0, smaller / larger).otherwise(0.0).alias("similarity"),
        F.array_sort(F.array_intersect(old_names, new_names)).alias("shared"),
        F.array_sort(F.array_except(old_names, new_names)).alias("only_old"),
        F.array_sort(F.array_except(new_names, old_names)).alias("only_new"))


def suggest_replacements(spark: SparkSession, root: str) -> DataFrame:
    """How closely the fields of the old plugin's script types match those of all other types."""
    rows = flattened_tasks(read_table(spark, root, "release_docs")).filter(
        F.col("sub_pos").isNull() & F.col("script_type").isNotNull())
    return suggested_replacements(rows, OLD_PLUGIN)


def _root_fields(spark, root):
    cfg = spread(read_table(spark, root, "configurations"))
    return cfg.select("ci_uid", "ci_type", K.root_fields_column(True)(F.col("content")).alias("f"))


def configuration_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Root fields of configuration documents per configuration type and JSON kind."""
    fields = _root_fields(spark, root).filter(F.col("f.error").isNull()).select(
        "ci_type", F.inline("f.fields"))
    return fields.groupBy("ci_type", "field", "kind").agg(F.count(F.lit(1)).alias("documents"))


def stale_configuration_types(spark: SparkSession, root: str) -> DataFrame:
    """Configurations whose root type is missing, not text, or not the type column."""
    f = _root_fields(spark, root).filter(F.col("f.error").isNull())
    stale = F.col("f.root_type").isNull() | (F.col("f.root_type") != F.col("ci_type"))
    return f.filter(stale).select("ci_uid", "ci_type", F.col("f.root_type").alias("root_type"))


def server_references(spark: SparkSession, root: str) -> DataFrame:
    """How many script tasks name each configuration in their server field."""
    rows = (flattened_tasks(read_table(spark, root, "release_docs"))
            .filter(F.col("sub_pos").isNull() & F.col("has_script") & F.col("server").isNotNull()))
    refs = (rows.withColumn("n", F.regexp_extract("server", SERVER_PATTERN, 1))
            .filter(F.col("server").rlike(SERVER_PATTERN))
            .select("ci_uid", F.col("n").try_cast("bigint").alias("config_uid")))
    counts = refs.groupBy("config_uid").agg(F.count(F.lit(1)).alias("tasks"),
                                           F.count_distinct("ci_uid").alias("releases"))
    cfg = read_table(spark, root, "configurations").select(F.col("ci_uid").alias("config_uid"), "ci_type")
    return counts.join(cfg, "config_uid", "left").select("config_uid", "ci_type", "tasks", "releases")


def backup_drift(spark: SparkSession, root: str) -> DataFrame:
    """Task backups whose script type no longer matches the live task."""
    backups = spread(read_table(spark, root, "task_backups"))
    typed = backups.select("task_id", "ci_uid",
                           K.script_type_column(True)(F.col("content")).alias("backup_type"))
    live = (flattened_tasks(read_table(spark, root, "release_docs")).filter(F.col("has_script"))
            .select("ci_uid", "task_id", F.col("task_type").alias("live_type")))
    return (typed.filter(F.col("backup_type").isNotNull())
            .join(live, ["ci_uid", "task_id"])
            .filter(~F.col("backup_type").eqNullSafe(F.col("live_type")))
            .select("task_id", "ci_uid", "backup_type", "live_type"))


def undecodable_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document that is NULL, corrupt or not a JSON object."""
    parts = []
    for tbl, key, blob, compressed in (("configurations", "ci_uid", "content", True),
                                       ("release_docs", "ci_uid", "content", True),
                                       ("task_backups", "task_id", "content", True),
                                       ("archive_releases", "releaseid", "releasejson", False)):
        df = spread(read_table(spark, root, tbl))
        parts.append(df.select(F.lit(tbl).alias("tbl"), F.col(key).cast("string").alias("doc_key"),
                               K.health_column(compressed)(F.col(blob)).alias("reason"))
                     .filter(F.col("reason").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Index rows and backups pointing to releases that no longer exist."""
    releases = read_table(spark, root, "release_docs").select(F.col("ci_uid").alias("release_uid"))
    idx = read_table(spark, root, "task_index").select(F.lit("task_index").alias("tbl"), "release_uid")
    bk = read_table(spark, root, "task_backups").select(F.lit("task_backups").alias("tbl"),
                                                        F.col("ci_uid").alias("release_uid"))
    counted = idx.unionByName(bk).groupBy("tbl", "release_uid").agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(releases, "release_uid", "left_anti").select("tbl", "release_uid", "rows")


ORPHAN_REFERENCES_SQL = """
SELECT 'task_index' AS tbl, release_uid, count(*) AS rows FROM task_index
WHERE release_uid NOT IN (SELECT ci_uid FROM release_docs) GROUP BY release_uid
UNION ALL
SELECT 'task_backups', ci_uid, count(*) FROM task_backups
WHERE ci_uid NOT IN (SELECT ci_uid FROM release_docs) GROUP BY ci_uid
"""


def task_type_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Task types in the live and archive indexes, with the releases each would open."""
    live = (read_table(spark, root, "task_index").groupBy("task_type")
            .agg(F.count(F.lit(1)).alias("live_rows"), F.count_distinct("release_uid").alias("live_releases")))
    arch = (read_table(spark, root, "archive_task_index").groupBy(F.col("tasktype").alias("task_type"))
            .agg(F.count(F.lit(1)).alias("archive_rows"),
                 F.count_distinct("releaseid").alias("archive_releases")))
    j = live.join(arch, "task_type", "full_outer")
    return j.select("task_type", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                   ("live_rows", "live_releases", "archive_rows", "archive_releases")])


TASK_TYPE_INVENTORY_SQL = """
WITH l AS (SELECT task_type, count(*) AS live_rows, count(DISTINCT release_uid) AS live_releases
           FROM task_index GROUP BY task_type),
a AS (SELECT tasktype AS task_type, count(*) AS archive_rows, count(DISTINCT releaseid) AS archive_releases
      FROM archive_task_index GROUP BY tasktype)
SELECT coalesce(l.task_type, a.task_type) AS task_type, coalesce(live_rows, 0) AS live_rows,
       coalesce(live_releases, 0) AS live_releases, coalesce(archive_rows, 0) AS archive_rows,
       coalesce(archive_releases, 0) AS archive_releases
FROM l FULL OUTER JOIN a ON l.task_type = a.task_type
"""


def approx_releases_per_task_type(spark: SparkSession, root: str) -> DataFrame:
    """Per task type, index rows and an estimate of the live releases it would open.

    A HyperLogLog++ sketch per type, merged map-side, with 1% relative standard
    deviation: no per-type set of release ids is ever built.
    """
    return (read_table(spark, root, "task_index").groupBy("task_type")
            .agg(F.count(F.lit(1)).alias("index_rows"),
                 F.approx_count_distinct("release_uid", rsd=0.01).cast("double").alias("releases")))


# Characters the JVM's trim removes: everything up to U+0020.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _loose(col):
    return F.lower(F.regexp_replace(col, _EDGE_BLANKS, ""))


def near_miss_types(spark: SparkSession, root: str) -> DataFrame:
    """Rows every stored mapping would silently skip: their type equals a rule's
    old type only when letter case and edge blanks are ignored.

    Matching is exact, so an upper-cased or blank-padded type is never
    migrated. Each table is reduced to a small per-type count first; the rule
    types of all mappings, read from the mapping bodies on the executors, are
    joined to those counts on the loosened type.
    """
    from remodel.plans.mappings import sorted_actions
    rules = sorted_actions(read_table(spark, root, "mapping_files")).select(
        "mapping_id", "step", "type",
        F.when(F.col("type") == "ci_property", F.col("properties")["ciName"])
        .otherwise(F.coalesce(F.col("properties")["oldValue"], F.col("properties")["ciName"]))
        .alias("old_type"))
    rules = rules.filter(F.col("old_type").isNotNull())
    parts = []
    for tbl, col, rule_kind in (("entities", "ci_type", "ci"), ("configurations", "ci_type", "ci"),
                                ("task_index", "task_type", "task"),
                                ("archive_task_index", "tasktype", "task")):
        counts = (read_table(spark, root, tbl).groupBy(F.col(col).alias("found_type"))
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .filter(F.col("found_type").isNotNull())
                  .withColumn("_key", _loose(F.col("found_type"))))
        kinds = ["ci", "ci_property"] if rule_kind == "ci" else ["task"]
        r = rules.filter(F.col("type").isin(kinds)).withColumn("_key", _loose(F.col("old_type")))
        parts.append(r.join(counts, "_key")
                     .filter(F.col("found_type") != F.col("old_type"))
                     .select("mapping_id", "step", F.lit(tbl).alias("tbl"), "old_type", "found_type", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
