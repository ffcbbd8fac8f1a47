"""Unusual inputs, all made up for the test: empty tables, extreme numbers, badly shaped mappings."""

import pytest
from pyspark.sql import functions as F

from remodel import actions, session
from remodel.functions import jsontext
from remodel.jobs import audit_jobs
from remodel.operators import hierarchy, ids
from remodel.sources import tables


def test_long_and_negative_zero_integers_keep_their_text():
    text = '{"a":' + "7" * 5000 + ',"b":-0,"c":[-0,12]}'
    value, exact = jsontext.loads(text)
    assert exact and jsontext.dumps(value, exact) == text


def test_empty_tables_are_counted(spark):
    empty = spark.range(0)
    got = tables.load_counts({"a": empty, "b": spark.range(3)}).collect()
    assert {r.tbl: r.rows for r in got} == {"a": 0, "b": 3}


def test_badly_shaped_mappings_are_reported():
    action = '{"systemType":"release","actions":[{"type":"task","action":"update","%s":%s}]}'
    for key, value in (("properties", '"text"'), ("properties", "[1]"), ("contentActions", "5"),
                       ("contentActions", '[{"action":"create","properties":3}]')):
        assert actions.validate_body(action % (key, value)) == (1, 1)


def test_tasks_without_a_type_are_not_missing(spark):
    docs = spark.createDataFrame([(1, "t1", None), (1, "t2", "x"), (1, "t3", "x")], "r long, task_id string, task_type string")
    index = spark.createDataFrame([(1, "t1", "x"), (1, "t2", None), (1, "t4", "x")], "r long, task_id string, index_type string")
    got = {r.task_id: r.problem for r in audit_jobs._mismatch(docs, index, "r").collect()}
    assert got == {"t1": "type_differs", "t2": "type_differs", "t3": "unindexed", "t4": "no_document"}


def test_descendants_at_any_depth(spark):
    items = spark.range(300).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent_id"),
                                   F.when(F.col("id") == 0, "gone").otherwise("other").alias("ci_type"))
    got = hierarchy.descendants_of_type(items, "gone").collect()
    assert {r.id: r.depth for r in got} == {k: k for k in range(1, 300)}


def test_descendants_beside_cycles_and_missing_parents(spark):
    rows = [(1, None, "gone"), (2, 1, "a"), (3, 2, "gone"), (4, 3, "a"), (5, 4, None), (6, 7, "a"), (7, 6, "a"),
            (8, 6, "a"), (9, 99, "a"), (10, 9, "a"), (11, None, "a"), (12, 11, "a"), (13, 14, "gone"), (14, 13, "a")]
    got = hierarchy.descendants_of_type(spark.createDataFrame(rows, "id long, parent_id long, ci_type string"), "gone")
    assert {tuple(r) for r in got.collect()} == {(2, 1, 1), (4, 3, 1), (5, 3, 2), (14, 13, 1)}


def test_key_ranges_stay_balanced_beside_an_outlier(spark):
    rows = spark.range(2000).union(spark.createDataFrame([(10 ** 15,)], "id long"))
    sizes = [r["count"] for r in ids.deal_by_key(rows, "id", 10).groupBy("_bucket").count().collect()]
    assert sum(sizes) == 2001 and max(sizes) < 600


def test_documents_reach_python_in_small_batches(spark):
    import pyarrow as pa
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    docs = spark.range(20_000, numPartitions=1).selectExpr("id", "repeat('x', if(id < 1000, 50000, 10)) AS content")
    seen = session.spread(docs).mapInArrow(sizes, "n long, size long").collect()
    assert sum(r.n for r in seen) == 20_000
    assert max(r.n for r in seen) <= 1000 and max(r.size for r in seen) < 5 << 20
