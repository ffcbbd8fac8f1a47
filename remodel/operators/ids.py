"""Dense new ids for rows about to be inserted, independent of partitioning.

New rows get consecutive ids from ``max(id) + 1`` of the target table (0 for
an empty table), numbered in ascending order of a unique source key. A global
``row_number()`` would pull every row into one task, so the rows are dealt over
ranges of the key whose bounds Spark samples: each range holds about as many
rows as any other, however unevenly the keys lie. The rows are written with
their range number, so counting and numbering see the same ranges. The counts
become offsets with a running sum over the small table of ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remodel.session import cut_lineage

ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 20_000


def next_id(table: DataFrame, id_col: str = "id") -> int:
    """``max(id) + 1`` of a table, or 0 when it is empty (one small aggregate)."""
    top = table.agg(F.max(id_col).alias("m")).first()["m"]
    return 0 if top is None else int(top) + 1


def key_stats(rows: DataFrame, key_col: str) -> tuple[int | None, int | None, int]:
    """``(min, max, count)`` of the key, from one small aggregate."""
    stats = rows.agg(F.min(key_col).alias("lo"), F.max(key_col).alias("hi"),
                     F.count(F.lit(1)).alias("n")).first()
    n = int(stats["n"])
    if n == 0:
        return None, None, 0
    return int(stats["lo"]), int(stats["hi"]), n


def deal_by_key(rows: DataFrame, key_col: str, buckets: int) -> DataFrame:
    """The rows with ``_bucket``, the number of their key range, written once."""
    return cut_lineage(rows.repartitionByRange(buckets, key_col).withColumn("_bucket", F.spark_partition_id()))


def assign_ids(rows: DataFrame, key_col: str, start: int, out_col: str = "new_id",
               rows_per_bucket: int = ROWS_PER_BUCKET, stats=None) -> DataFrame:
    """Number ``rows`` from ``start`` in ascending ``key_col`` (which must be unique).

    ``stats`` is :func:`key_stats` of ``rows`` when the caller has it already.
    There are at most ``MAX_BUCKETS`` ranges, which grow with larger inputs, so
    broadcasting their offsets is bounded.
    """
    n = (stats if stats is not None else key_stats(rows, key_col))[2]
    if n == 0:
        return rows.withColumn(out_col, F.lit(None).cast("bigint"))
    if n <= rows_per_bucket:
        within = F.row_number().over(Window.orderBy(key_col))
        return rows.withColumn(out_col, F.lit(start).cast("bigint") + within - F.lit(1))

    bucketed = deal_by_key(rows, key_col, min(MAX_BUCKETS, -(-n // rows_per_bucket)))
    offsets = (bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.sum("_n").over(
                   Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key_col))
    return (bucketed.join(F.broadcast(offsets), "_bucket")
            .withColumn(out_col, F.lit(start).cast("bigint") + F.col("_offset") + within - F.lit(1))
            .drop("_bucket", "_offset"))
