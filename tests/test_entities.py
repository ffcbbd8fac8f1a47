"""Entity operators: hand-built edge cases and SQL statements over the export."""

import datetime as dt

import duckdb
import pytest

from remodel.jobs import audit_jobs, document_jobs, entity_jobs
from remodel.operators import entities as ops
from remodel.operators.hierarchy import descendants_of_type
from remodel.operators.ids import assign_ids

ENT_SCHEMA = ("id bigint, ci_type string, name string, parent_id bigint, token string, "
              "created_at timestamp_ntz, created_by string, modified_at timestamp_ntz, "
              "modified_by string, path string, secured_ci bigint")
PROP_SCHEMA = ("id bigint, ci_id bigint, name string, string_value string, boolean_value boolean, "
               "integer_value int, date_value timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)


def ents(spark, rows):
    """Items made up for the test: (id, type, parent) with filler columns."""
    return spark.createDataFrame([(i, t, f"n{i}", p, "tok", T0, "u", None, None, f"/p/{i}", None)
                                  for i, t, p in rows], ENT_SCHEMA)


def props(spark, rows):
    """Property rows made up for the test: (id, item, name, string value)."""
    return spark.createDataFrame([(i, c, n, v, None, None, None) for i, c, n, v in rows], PROP_SCHEMA)


def test_rename_keeps_null_and_case_variants(spark):
    e = ents(spark, [(1, "a.B", None), (2, "A.B", None), (3, None, None), (4, "a.B ", None)])
    out = {r["id"]: r["ci_type"] for r in ops.rename_type(e, "a.B", "c.D").collect()}
    assert out == {1: "c.D", 2: "A.B", 3: None, 4: "a.B "}


@pytest.mark.parametrize("pairs,want", [
    ([("A", "B"), ("B", "C")], {"A": "C", "B": "C"}),
    ([("A", "B"), ("B", "A")], {"A": "A", "B": "A"}),
    ([("x", "X")], {"x": "X"}),
])
def test_remap_chains(spark, pairs, want):
    e = ents(spark, [(i, t, None) for i, t in enumerate(sorted(want), start=1)])
    out = {r["ci_type"] for r in ops.remap_types(e, pairs).collect()}
    assert out == set(want.values())


def test_copy_has_no_properties_and_keeps_parent(spark):
    e = ents(spark, [(10, "t", 3), (11, "u", None), (5, "t", None)])
    res = ops.copy_entities(e, "t", "t2", "-c")
    rows = sorted(res.entities.collect(), key=lambda r: r["id"])
    assert [(r["id"], r["source_id"], r["parent_id"], r["name"]) for r in rows] == \
        [(12, 5, None, "n5-c"), (13, 10, 3, "n10-c")]
    assert res.count == 2


def test_delete_keeps_children(spark):
    e = ents(spark, [(1, "d", None), (2, "x", 1), (3, "d", 2)])
    p = props(spark, [(100, 1, "a", "v"), (101, 2, "a", "v"), (102, 3, "b", "v"), (103, 9, "a", "v")])
    kept, p_left, deleted, p_gone = ops.delete_entities(e, p, "d")
    assert [r["id"] for r in kept.collect()] == [2]
    assert kept.first()["parent_id"] == 1
    assert sorted(r["id"] for r in p_left.collect()) == [101, 103]
    assert p_gone.count() == 2


def test_add_property_twice_and_empty_target(spark):
    e = ents(spark, [(1, "t", None), (2, "t", None)])
    empty = props(spark, [])
    p1, added = ops.add_property(e, empty, "t", "k", {"string_value": "s", "integer_value": "3"})
    assert sorted((r["id"], r["string_value"], r["integer_value"]) for r in added.collect()) == \
        [(0, "s", None), (1, "s", None)]
    p2, added2 = ops.add_property(e, p1, "t", "k", {"boolean_value": "yes"})
    assert p2.count() == 4
    assert {r["boolean_value"] for r in added2.collect()} == {False}


def test_rename_and_delete_property_only_on_type(spark):
    e = ents(spark, [(1, "t", None), (2, "u", None)])
    p = props(spark, [(1, 1, "a", "x"), (2, 2, "a", "x"), (3, 1, "a", "y"), (4, 7, "a", "z")])
    renamed = {r["id"]: r["name"] for r in ops.rename_property(p, e, "t", "a", "b").collect()}
    assert renamed == {1: "b", 2: "a", 3: "b", 4: "a"}
    left, gone = ops.delete_property(p, e, "t", "a")
    assert sorted(r["id"] for r in left.collect()) == [2, 4]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_assign_ids_independent_of_partitioning(spark, parts):
    keys = [5, 3, 900, 17, 2, 44, 1000, 8]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(parts)
    got = {r["k"]: r["new_id"] for r in assign_ids(df, "k", 100, rows_per_bucket=2).collect()}
    assert got == {k: 100 + i for i, k in enumerate(sorted(keys))}


def test_descendants_depth_and_cycles(spark):
    e = ents(spark, [(1, "d", None), (2, "x", 1), (3, "x", 2), (4, "d", 3), (5, "x", 4),
                     (6, "x", 7), (7, "x", 6), (8, "d", 9), (9, "x", 8), (10, "x", 99)])
    got = {r["id"]: (r["ancestor_id"], r["depth"]) for r in descendants_of_type(e, "d").collect()}
    assert got == {2: (1, 1), 3: (1, 2), 5: (4, 1), 9: (8, 1)}


SQL_JOBS = [
    ("rename_type", entity_jobs.rename_type, entity_jobs.RENAME_TYPE_SQL),
    ("assign_ids", entity_jobs.assign_ids, entity_jobs.ASSIGN_IDS_SQL),
    ("copy_entities", entity_jobs.copy_entities, entity_jobs.COPY_ENTITIES_SQL),
    ("copy_entities_with_properties", entity_jobs.copy_entities_with_properties,
     entity_jobs.COPY_ENTITIES_WITH_PROPERTIES_SQL),
    ("add_property_string", entity_jobs.add_property_string, entity_jobs.ADD_PROPERTY_STRING_SQL),
    ("add_property_boolean", entity_jobs.add_property_boolean, entity_jobs.ADD_PROPERTY_BOOLEAN_SQL),
    ("add_property_integer", entity_jobs.add_property_integer, entity_jobs.ADD_PROPERTY_INTEGER_SQL),
    ("add_property_date", entity_jobs.add_property_date, entity_jobs.ADD_PROPERTY_DATE_SQL),
    ("delete_entities", entity_jobs.delete_entities, entity_jobs.DELETE_ENTITIES_SQL),
    ("rename_property", entity_jobs.rename_property, entity_jobs.RENAME_PROPERTY_SQL),
    ("delete_property", entity_jobs.delete_property, entity_jobs.DELETE_PROPERTY_SQL),
    ("rename_then_count_properties", entity_jobs.rename_then_count_properties,
     entity_jobs.RENAME_THEN_COUNT_PROPERTIES_SQL),
    ("type_inventory", entity_jobs.type_inventory, entity_jobs.TYPE_INVENTORY_SQL),
    ("property_inventory", entity_jobs.property_inventory, entity_jobs.PROPERTY_INVENTORY_SQL),
    ("orphan_properties", entity_jobs.orphan_properties, entity_jobs.ORPHAN_PROPERTIES_SQL),
    ("dangling_parents", entity_jobs.dangling_parents, entity_jobs.DANGLING_PARENTS_SQL),
    ("duplicate_properties", entity_jobs.duplicate_properties, entity_jobs.DUPLICATE_PROPERTIES_SQL),
    ("dedupe_properties", entity_jobs.dedupe_properties, entity_jobs.DEDUPE_PROPERTIES_SQL),
    ("remap_types", entity_jobs.remap_types, entity_jobs.REMAP_TYPES_SQL),
    ("extract_changed_rows", entity_jobs.extract_changed_rows, entity_jobs.EXTRACT_CHANGED_ROWS_SQL),
    ("merge_changes", entity_jobs.merge_changes, entity_jobs.MERGE_CHANGES_SQL),
    ("verify_migration", entity_jobs.verify_migration, entity_jobs.VERIFY_MIGRATION_SQL),
    ("rename_chain_lookup", entity_jobs.rename_chain_lookup, entity_jobs.RENAME_CHAIN_LOOKUP_SQL),
    ("preview_accuracy", entity_jobs.preview_accuracy, entity_jobs.PREVIEW_ACCURACY_SQL),
    ("preview_document_mapping", document_jobs.preview_document_mapping,
     document_jobs.PREVIEW_DOCUMENT_MAPPING_SQL),
    ("affected_documents", document_jobs.affected_documents, document_jobs.AFFECTED_DOCUMENTS_SQL),
    ("retype_task_index", document_jobs.retype_task_index, document_jobs.RETYPE_TASK_INDEX_SQL),
    ("orphan_references", audit_jobs.orphan_references, audit_jobs.ORPHAN_REFERENCES_SQL),
    ("task_type_inventory", audit_jobs.task_type_inventory, audit_jobs.TASK_TYPE_INVENTORY_SQL),
]


def _duck(root):
    con = duckdb.connect()
    for t in ("entities", "ci_properties", "configurations", "release_docs", "task_index",
              "task_backups", "archive_releases", "archive_task_index", "mapping_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", SQL_JOBS, ids=[j[0] for j in SQL_JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    df = job(spark, root)
    got = _norm(tuple(r) for r in df.collect())
    want = _norm(_duck(root).execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall())
    assert got == want
