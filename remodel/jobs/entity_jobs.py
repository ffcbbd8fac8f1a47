"""Ready-to-run entity-layout jobs over an export folder.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
export's Parquet tables, and returns a DataFrame. The constants below are the
example migration these jobs carry out; the operators they call take any
types and names. Where a job's result can be stated in SQL, the statement sits
beside it (``*_SQL``), written against views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remodel.operators import entities as ops
from remodel.operators.ids import assign_ids as _assign_ids
from remodel.operators.ids import next_id
from remodel.plans import mappings
from remodel.sources.tables import read_table

WEB_SERVER, HTTP_SERVER = "web.Server", "web.HttpServer"
DB_INSTANCE, DB_REPLICA, REPLICA_SUFFIX = "db.Instance", "db.ReplicaInstance", "-replica"
BROKER = "mq.Broker"
DEPLOYABLE = "app.Deployable"


def _ents(spark, root):
    return read_table(spark, root, "entities")


def _props(spark, root):
    return read_table(spark, root, "ci_properties")


# ---------------------------------------------------------------- renames

def rename_type(spark: SparkSession, root: str) -> DataFrame:
    """Rename one item type; every other row and column stays as it is."""
    return ops.rename_type(_ents(spark, root), WEB_SERVER, HTTP_SERVER).select("id", "ci_type")


RENAME_TYPE_SQL = """
SELECT id, CASE WHEN ci_type = 'web.Server' THEN 'web.HttpServer' ELSE ci_type END AS ci_type
FROM entities
"""


def _rename_pairs(spark, root, mapping_id):
    mapping = mappings.load_mapping(read_table(spark, root, "mapping_files"), mapping_id).check()
    return [(a.arg("oldValue"), a.arg("newValue")) for a in mapping.actions
            if (a.type, a.action) == ("ci", "update")]


def remap_types(spark: SparkSession, root: str) -> DataFrame:
    """Apply the namespace-move mapping's ordered type renames to every item."""
    pairs = _rename_pairs(spark, root, 101)
    return ops.remap_types(_ents(spark, root), pairs).select("id", "ci_type")


def rename_chain_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Compose the chained-renames mapping into one from-type to final-type lookup."""
    return mappings.rename_lookup(read_table(spark, root, "mapping_files"), 104)


def extract_changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The item rows the namespace move changes, as a delta (id, old, new type)."""
    pairs = _rename_pairs(spark, root, 101)
    ents = _ents(spark, root)
    moved = ops.remap_types(ents.select("id", F.col("ci_type").alias("old_type"),
                                        F.col("ci_type").alias("new_type")), pairs, "new_type")
    return moved.filter(~F.col("old_type").eqNullSafe(F.col("new_type")))


def merge_changes(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the namespace-move delta into the item table by id."""
    from remodel.sources.snapshots import merge_by_key
    delta = extract_changed_rows(spark, root).select("id", F.col("new_type").alias("ci_type"))
    target = _ents(spark, root)
    return merge_by_key(target, delta, "id").select("id", "ci_type")


def verify_migration(spark: SparkSession, root: str) -> DataFrame:
    """After the namespace move: no item keeps an old type, new types hold the old rows."""
    pairs = _rename_pairs(spark, root, 101)
    ents = _ents(spark, root)
    after = ops.remap_types(ents, pairs)
    named = sorted({t for p in pairs for t in p})
    before_n = ents.filter(F.col("ci_type").isin(named)).groupBy("ci_type").count()
    after_n = after.filter(F.col("ci_type").isin(named)).groupBy("ci_type").count()
    steps = spark.createDataFrame([(i, o, n) for i, (o, n) in enumerate(pairs, start=1)],
                                  "step int, old_type string, new_type string")
    b = before_n.select(F.col("ci_type").alias("old_type"), F.col("count").alias("before"))
    r = after_n.select(F.col("ci_type").alias("old_type"), F.col("count").alias("remaining"))
    nn = after_n.select(F.col("ci_type").alias("new_type"), F.col("count").alias("new_rows"))
    out = (steps.join(F.broadcast(b), "old_type", "left").join(F.broadcast(r), "old_type", "left")
           .join(F.broadcast(nn), "new_type", "left"))
    return out.select(
        "step", "old_type", "new_type",
        F.coalesce("before", F.lit(0)).alias("before"),
        F.coalesce("remaining", F.lit(0)).alias("remaining"),
        F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
        (F.coalesce("remaining", F.lit(0)) == 0).alias("ok"))


def preview_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per-action preview next to the exact count, for the chained-renames mapping."""
    from remodel.plans.entity_migration import type_counts_by_step
    pairs = _rename_pairs(spark, root, 104)
    preview, applied = type_counts_by_step(_ents(spark, root), pairs)
    rows = [(i, old, p, a, p != a) for i, ((old, _), p, a) in
            enumerate(zip(pairs, preview, applied), start=1)]
    return spark.createDataFrame(rows, "step int, old_type string, preview_rows bigint, "
                                       "applied_rows bigint, differs boolean")


# ------------------------------------------------------------- inserts

def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense new ids after the current maximum for the items about to be copied."""
    ents = _ents(spark, root)
    start = next_id(ents)
    rows = ents.filter(F.col("ci_type") == F.lit(DEPLOYABLE)).select(F.col("id").alias("source_id"))
    return _assign_ids(rows, "source_id", start, "new_id")


ASSIGN_IDS_SQL = """
SELECT id AS source_id,
       (SELECT coalesce(max(id), -1) + 1 FROM entities) + row_number() OVER (ORDER BY id) - 1 AS new_id
FROM entities WHERE ci_type = 'app.Deployable'
"""


def copy_entities(spark: SparkSession, root: str) -> DataFrame:
    """Clone the database instances as replicas with fresh ids and a suffix."""
    copies = ops.copy_entities(_ents(spark, root), DB_INSTANCE, DB_REPLICA, REPLICA_SUFFIX).entities
    return copies.select("id", "source_id", "ci_type", "name", "path", "parent_id", "token",
                         "created_at", "created_by", "modified_at", "modified_by", "secured_ci")


COPY_ENTITIES_SQL = """
SELECT (SELECT max(id) + 1 FROM entities) + row_number() OVER (ORDER BY id) - 1 AS id,
       id AS source_id, 'db.ReplicaInstance' AS ci_type,
       name || '-replica' AS name, path || '-replica' AS path, parent_id, token,
       created_at, created_by, modified_at, modified_by, secured_ci
FROM entities WHERE ci_type = 'db.Instance'
"""


def copy_entities_with_properties(spark: SparkSession, root: str) -> DataFrame:
    """The documented copy: replicas plus copies of their property rows."""
    ents, props = _ents(spark, root), _props(spark, root)
    copied = ops.copy_entities(ents, DB_INSTANCE, DB_REPLICA, REPLICA_SUFFIX)
    return ops.copy_properties(props, copied.id_map)


COPY_ENTITIES_WITH_PROPERTIES_SQL = """
WITH src AS (
  SELECT id, (SELECT max(id) + 1 FROM entities) + row_number() OVER (ORDER BY id) - 1 AS new_id
  FROM entities WHERE ci_type = 'db.Instance')
SELECT (SELECT max(id) + 1 FROM ci_properties) + row_number() OVER (ORDER BY p.id) - 1 AS id,
       p.id AS source_id, s.new_id AS ci_id, p.name, p.string_value, p.boolean_value,
       p.integer_value, p.date_value
FROM ci_properties p JOIN src s ON p.ci_id = s.id
"""


def _add_property(spark, root, ci_type, name, args):
    ents, props = _ents(spark, root), _props(spark, root)
    return ops.property_rows_to_add(ents, props, ci_type, name, args)


def add_property_string(spark: SparkSession, root: str) -> DataFrame:
    """Add a constant string property to every web server."""
    return _add_property(spark, root, WEB_SERVER, "protocol", {"string_value": "https"})


def add_property_boolean(spark: SparkSession, root: str) -> DataFrame:
    """Add a boolean property, its text constant parsed by the true-only-for-'true' rule."""
    return _add_property(spark, root, "infra.WinHost", "tlsEnabled", {"boolean_value": "TRUE"})


def add_property_integer(spark: SparkSession, root: str) -> DataFrame:
    """Add a 32-bit integer property to every database instance."""
    return _add_property(spark, root, DB_INSTANCE, "lagSeconds", {"integer_value": "30"})


def add_property_date(spark: SparkSession, root: str) -> DataFrame:
    """Add a timestamp property given as ISO text."""
    return _add_property(spark, root, DEPLOYABLE, "migratedAt", {"date_value": "2026-07-02T13:30:00"})


def _add_property_sql(ci_type, name, column, value_sql):
    cols = {"string_value": "CAST(NULL AS VARCHAR)", "boolean_value": "CAST(NULL AS BOOLEAN)",
            "integer_value": "CAST(NULL AS INTEGER)", "date_value": "CAST(NULL AS TIMESTAMP)"}
    cols[column] = value_sql
    return f"""
SELECT (SELECT coalesce(max(id), -1) + 1 FROM ci_properties) + row_number() OVER (ORDER BY id) - 1 AS id,
       id AS ci_id, '{name}' AS name, {cols['string_value']} AS string_value,
       {cols['boolean_value']} AS boolean_value, {cols['integer_value']} AS integer_value,
       {cols['date_value']} AS date_value
FROM entities WHERE ci_type = '{ci_type}'
"""


ADD_PROPERTY_STRING_SQL = _add_property_sql("web.Server", "protocol", "string_value", "'https'")
ADD_PROPERTY_BOOLEAN_SQL = _add_property_sql("infra.WinHost", "tlsEnabled", "boolean_value", "TRUE")
ADD_PROPERTY_INTEGER_SQL = _add_property_sql("db.Instance", "lagSeconds", "integer_value", "30")
ADD_PROPERTY_DATE_SQL = _add_property_sql("app.Deployable", "migratedAt", "date_value",
                                          "TIMESTAMP '2026-07-02 13:30:00'")


# ------------------------------------------------------------- deletes

def delete_entities(spark: SparkSession, root: str) -> DataFrame:
    """Delete the brokers and their property rows; report removed and kept rows."""
    ents, props = _ents(spark, root), _props(spark, root)
    kept, props_left, deleted, props_gone = ops.delete_entities(ents, props, BROKER)
    flag = ents.select(F.coalesce(F.col("ci_type") == F.lit(BROKER), F.lit(False)).alias("gone"))
    gone_ids = deleted.select(F.col("id").alias("ci_id"), F.lit(True).alias("gone")).distinct()
    pflag = (props.select("ci_id").join(gone_ids, "ci_id", "left")
             .select(F.coalesce("gone", F.lit(False)).alias("gone")))

    def counts(flags: DataFrame, tbl: str) -> DataFrame:
        return flags.agg(F.count_if("gone").alias("rows_deleted"), F.count_if(~F.col("gone")).alias("rows_left")) \
            .select(F.lit(tbl).alias("tbl"), "rows_deleted", "rows_left")

    return counts(flag, "entities").unionByName(counts(pflag, "ci_properties"))


DELETE_ENTITIES_SQL = """
SELECT 'entities' AS tbl, count(*) FILTER (WHERE ci_type = 'mq.Broker') AS rows_deleted,
       count(*) FILTER (WHERE ci_type IS DISTINCT FROM 'mq.Broker') AS rows_left FROM entities
UNION ALL
SELECT 'ci_properties', count(*) FILTER (WHERE ci_id IN (SELECT id FROM entities WHERE ci_type = 'mq.Broker')),
       count(*) FILTER (WHERE ci_id NOT IN (SELECT id FROM entities WHERE ci_type = 'mq.Broker'))
FROM ci_properties
"""


def rename_property(spark: SparkSession, root: str) -> DataFrame:
    """Rename property address to hostAddress, only on SSH hosts."""
    ents, props = _ents(spark, root), _props(spark, root)
    return ops.rename_property(props, ents, "infra.SshHost", "address", "hostAddress").select(
        "id", "ci_id", "name")


RENAME_PROPERTY_SQL = """
SELECT id, ci_id, CASE WHEN name = 'address'
  AND ci_id IN (SELECT id FROM entities WHERE ci_type = 'infra.SshHost') THEN 'hostAddress' ELSE name END AS name
FROM ci_properties
"""


def delete_property(spark: SparkSession, root: str) -> DataFrame:
    """Delete property os, only on Windows hosts; the remaining rows."""
    ents, props = _ents(spark, root), _props(spark, root)
    left, _ = ops.delete_property(props, ents, "infra.WinHost", "os")
    return left.select("id", "ci_id", "name")


DELETE_PROPERTY_SQL = """
SELECT id, ci_id, name FROM ci_properties
WHERE NOT (name = 'os' AND ci_id IN (SELECT id FROM entities WHERE ci_type = 'infra.WinHost'))
"""


# ------------------------------------------------------------- flagship

def rename_then_count_properties(spark: SparkSession, root: str) -> DataFrame:
    """Rename a type, rename a property on the new type, count rows per (type, name).

    The count needs each property row's owner type anyway, so the property
    rename is decided on that same join (a ``CASE`` on the owner's type and the
    name) instead of a second join to the renamed items: one shuffle of the
    property table, or none when the items are broadcast.
    """
    ents, props = _ents(spark, root), _props(spark, root)
    ents = ops.rename_type(ents, WEB_SERVER, HTTP_SERVER)
    owned = props.select("ci_id", "name").join(ents.select(F.col("id").alias("ci_id"), "ci_type"), "ci_id")
    renamed = (F.col("ci_type") == F.lit(HTTP_SERVER)) & (F.col("name") == F.lit("address"))
    owned = owned.withColumn("name", F.when(renamed, F.lit("hostAddress")).otherwise(F.col("name")))
    return owned.groupBy("ci_type", "name").agg(F.count(F.lit(1)).alias("rows"))


RENAME_THEN_COUNT_PROPERTIES_SQL = """
WITH e AS (SELECT id, CASE WHEN ci_type = 'web.Server' THEN 'web.HttpServer' ELSE ci_type END AS ci_type
           FROM entities),
p AS (SELECT p.ci_id, CASE WHEN p.name = 'address' AND e.ci_type = 'web.HttpServer'
                           THEN 'hostAddress' ELSE p.name END AS name
      FROM ci_properties p JOIN e ON p.ci_id = e.id)
SELECT e.ci_type, p.name, count(*) AS rows FROM p JOIN e ON p.ci_id = e.id GROUP BY ALL
"""


# ------------------------------------------------------------- audits

def type_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every item type in use with its item count, property rows and distinct names."""
    ents, props = _ents(spark, root), _props(spark, root)
    items = ents.groupBy("ci_type").agg(F.count(F.lit(1)).alias("items"))
    typed = props.select("ci_id", "name").join(
        ents.select(F.col("id").alias("ci_id"), "ci_type"), "ci_id")
    per_type = typed.groupBy("ci_type").agg(F.count(F.lit(1)).alias("property_rows"),
                                            F.count_distinct("name").alias("distinct_names"))
    out = items.join(per_type, items["ci_type"].eqNullSafe(per_type["ci_type"]), "left")
    return out.select(items["ci_type"], "items",
                      F.coalesce("property_rows", F.lit(0)).alias("property_rows"),
                      F.coalesce("distinct_names", F.lit(0)).alias("distinct_names"))


TYPE_INVENTORY_SQL = """
SELECT e.ci_type, count(*) AS items,
  coalesce((SELECT count(*) FROM ci_properties p JOIN entities x ON p.ci_id = x.id
            WHERE x.ci_type IS NOT DISTINCT FROM e.ci_type), 0) AS property_rows,
  coalesce((SELECT count(DISTINCT p.name) FROM ci_properties p JOIN entities x ON p.ci_id = x.id
            WHERE x.ci_type IS NOT DISTINCT FROM e.ci_type), 0) AS distinct_names
FROM entities e GROUP BY e.ci_type
"""


def property_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per (item type, property name): rows per value kind, empty rows, repeated names."""
    ents, props = _ents(spark, root), _props(spark, root)
    typed = props.join(ents.select(F.col("id").alias("ci_id"), "ci_type"), "ci_id")
    empty = (F.col("string_value").isNull() & F.col("boolean_value").isNull()
             & F.col("integer_value").isNull() & F.col("date_value").isNull())
    per_item = typed.groupBy("ci_type", "name", "ci_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("string_value").alias("s"), F.count("boolean_value").alias("b"),
        F.count("integer_value").alias("i"), F.count("date_value").alias("d"),
        F.count_if(empty).alias("e"))
    return per_item.groupBy("ci_type", "name").agg(
        F.sum("n").alias("rows"), F.sum("s").alias("string_rows"), F.sum("b").alias("boolean_rows"),
        F.sum("i").alias("integer_rows"), F.sum("d").alias("date_rows"),
        F.sum("e").alias("empty_rows"), F.count_if(F.col("n") > 1).alias("items_with_repeats"))


PROPERTY_INVENTORY_SQL = """
WITH t AS (SELECT e.ci_type, p.* FROM ci_properties p JOIN entities e ON p.ci_id = e.id),
per_item AS (SELECT ci_type, name, ci_id, count(*) AS n, count(string_value) AS s,
   count(boolean_value) AS b, count(integer_value) AS i, count(date_value) AS d,
   count(*) FILTER (WHERE string_value IS NULL AND boolean_value IS NULL
                    AND integer_value IS NULL AND date_value IS NULL) AS e
   FROM t GROUP BY ci_type, name, ci_id)
SELECT ci_type, name, sum(n) AS rows, sum(s) AS string_rows, sum(b) AS boolean_rows,
       sum(i) AS integer_rows, sum(d) AS date_rows, sum(e) AS empty_rows,
       count(*) FILTER (WHERE n > 1) AS items_with_repeats
FROM per_item GROUP BY ci_type, name
"""


def orphan_properties(spark: SparkSession, root: str) -> DataFrame:
    """Property rows whose item does not exist."""
    ents, props = _ents(spark, root), _props(spark, root)
    return props.join(ents.select(F.col("id").alias("ci_id")), "ci_id", "left_anti").select(
        "id", "ci_id", "name")


ORPHAN_PROPERTIES_SQL = """
SELECT id, ci_id, name FROM ci_properties WHERE ci_id NOT IN (SELECT id FROM entities)
"""


def dangling_parents(spark: SparkSession, root: str) -> DataFrame:
    """Items whose parent link points to an item that does not exist."""
    ents = _ents(spark, root)
    return (ents.filter(F.col("parent_id").isNotNull())
            .join(ents.select(F.col("id").alias("parent_id")), "parent_id", "left_anti")
            .select("id", "parent_id", "ci_type"))


DANGLING_PARENTS_SQL = """
SELECT id, parent_id, ci_type FROM entities
WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM entities)
"""


def duplicate_properties(spark: SparkSession, root: str) -> DataFrame:
    """Items holding the same property name more than once, with the group's ids."""
    props = _props(spark, root)
    value = F.when(
        F.col("string_value").isNotNull() | F.col("boolean_value").isNotNull()
        | F.col("integer_value").isNotNull() | F.col("date_value").isNotNull(),
        F.struct("string_value", "boolean_value", "integer_value", "date_value"))
    groups = props.groupBy("ci_id", "name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count_distinct(value).alias("distinct_values"))
    return groups.filter(F.col("rows") > 1)


DUPLICATE_PROPERTIES_SQL = """
SELECT ci_id, name, count(*) AS rows, list_sort(list(id)) AS ids,
  count(DISTINCT CASE WHEN string_value IS NOT NULL OR boolean_value IS NOT NULL
        OR integer_value IS NOT NULL OR date_value IS NOT NULL
        THEN row(string_value, boolean_value, integer_value, date_value) END) AS distinct_values
FROM ci_properties GROUP BY ci_id, name HAVING count(*) > 1
"""


def dedupe_properties(spark: SparkSession, root: str) -> DataFrame:
    """Keep the oldest row of each repeated (item, name); count the rows removed."""
    props = _props(spark, root)
    return props.groupBy("ci_id", "name").agg(
        F.min("id").alias("id"), (F.count(F.lit(1)) - 1).alias("dropped")).select(
        "id", "ci_id", "name", "dropped")


DEDUPE_PROPERTIES_SQL = """
SELECT min(id) AS id, ci_id, name, count(*) - 1 AS dropped FROM ci_properties GROUP BY ci_id, name
"""


def descendants_of_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Items left behind, at any depth, under the brokers a delete removes."""
    from remodel.operators.hierarchy import descendants_of_type
    return descendants_of_type(_ents(spark, root), BROKER)


def copy_subtrees(spark: SparkSession, root: str) -> DataFrame:
    """Copy the database instances with all items below them and all their properties.

    The item and property tables with the copies are published as a new snapshot.
    """
    from remodel.operators.hierarchy import copy_subtrees
    from remodel.session import cut_lineage, new_run_dir
    from remodel.sources.snapshots import write_snapshot
    entities, properties = _ents(spark, root), _props(spark, root)
    made = copy_subtrees(entities, DB_INSTANCE, DB_REPLICA, REPLICA_SUFFIX)
    copies, rows = cut_lineage(made.entities), cut_lineage(ops.copy_properties(properties, made.id_map))
    write_snapshot({"entities": entities.unionByName(copies.select(*entities.columns)),
                    "ci_properties": properties.unionByName(rows.select(*properties.columns))}, new_run_dir(spark, "subtrees"))
    held = rows.groupBy(F.col("ci_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return copies.join(held, "id", "left").select(
        "id", "source_id", "ci_type", "name", "path", "parent_id", F.coalesce("n", F.lit(0)).alias("property_rows"))


# ------------------------------------------------------------- SQL statements
# The statements below read the rename list straight from the stored mapping
# bodies (JSON functions, sorted stably by order) and apply it with a
# recursive walk, step by step; they state the results the jobs above compute.

def _renames_sql(mapping_id: int) -> str:
    return f"""
acts AS (
  SELECT m.mapping_id, t.pos, t.a
  FROM mapping_files m, unnest(json_extract(m.body, '$.actions[*]')) WITH ORDINALITY AS t(a, pos)
  WHERE m.mapping_id = {mapping_id}),
steps AS (
  SELECT row_number() OVER (ORDER BY coalesce(CAST(json_extract(a, '$.order') AS BIGINT), pos), pos) AS step,
         lower(json_extract_string(a, '$.type')) AS typ, lower(json_extract_string(a, '$.action')) AS act,
         json_extract_string(a, '$.properties.oldValue') AS old,
         json_extract_string(a, '$.properties.newValue') AS new
  FROM acts),
renames AS (
  SELECT row_number() OVER (ORDER BY step) AS k, step, old, new FROM steps
  WHERE typ = 'ci' AND act = 'update')"""


def _walk_sql(start_types: str) -> str:
    return f"""
walk(t0, t, k) AS (
  SELECT DISTINCT t, t, 0 FROM ({start_types}) s(t) WHERE t IS NOT NULL
  UNION ALL
  SELECT w.t0, CASE WHEN w.t = r.old THEN r.new ELSE w.t END, r.k
  FROM walk w JOIN renames r ON r.k = w.k + 1),
final AS (SELECT t0, t FROM walk WHERE k = (SELECT coalesce(max(k), 0) FROM renames))"""


REMAP_TYPES_SQL = f"""
WITH RECURSIVE {_renames_sql(101)}, {_walk_sql("SELECT ci_type FROM entities")}
SELECT e.id, coalesce(f.t, e.ci_type) AS ci_type FROM entities e LEFT JOIN final f ON e.ci_type = f.t0
"""

EXTRACT_CHANGED_ROWS_SQL = f"""
WITH RECURSIVE {_renames_sql(101)}, {_walk_sql("SELECT ci_type FROM entities")}
SELECT e.id, e.ci_type AS old_type, f.t AS new_type FROM entities e JOIN final f ON e.ci_type = f.t0
WHERE f.t <> e.ci_type
"""

MERGE_CHANGES_SQL = REMAP_TYPES_SQL

VERIFY_MIGRATION_SQL = f"""
WITH RECURSIVE {_renames_sql(101)}, {_walk_sql("SELECT ci_type FROM entities")},
after AS (SELECT coalesce(f.t, e.ci_type) AS t FROM entities e LEFT JOIN final f ON e.ci_type = f.t0)
SELECT r.k AS step, r.old AS old_type, r.new AS new_type,
  (SELECT count(*) FROM entities WHERE ci_type = r.old) AS before,
  (SELECT count(*) FROM after WHERE t = r.old) AS remaining,
  (SELECT count(*) FROM after WHERE t = r.new) AS new_rows,
  (SELECT count(*) FROM after WHERE t = r.old) = 0 AS ok
FROM renames r
"""

RENAME_CHAIN_LOOKUP_SQL = f"""
WITH RECURSIVE {_renames_sql(104)},
{_walk_sql("SELECT old FROM renames UNION SELECT new FROM renames")}
SELECT t0 AS from_type, t AS to_type FROM final
"""

PREVIEW_ACCURACY_SQL = f"""
WITH RECURSIVE {_renames_sql(104)}, {_walk_sql("SELECT ci_type FROM entities")},
counts AS (SELECT ci_type, count(*) AS n FROM entities GROUP BY ci_type)
SELECT r.k AS step, r.old AS old_type,
  coalesce((SELECT n FROM counts WHERE ci_type = r.old), 0) AS preview_rows,
  coalesce((SELECT sum(c.n) FROM walk w JOIN counts c ON c.ci_type = w.t0
            WHERE w.k = r.k - 1 AND w.t = r.old), 0) AS applied_rows,
  coalesce((SELECT n FROM counts WHERE ci_type = r.old), 0)
    <> coalesce((SELECT sum(c.n) FROM walk w JOIN counts c ON c.ci_type = w.t0
                 WHERE w.k = r.k - 1 AND w.t = r.old), 0) AS differs
FROM renames r
"""
