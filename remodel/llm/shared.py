"""Files that all tasks read, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remodel.session import new_run_dir

# A key is frequent when it holds one in so many rows, so there are never more frequent keys than that.
FREQUENT = 10_000
LEAST_FREQUENT = 100
SAMPLED_ROWS = 4_000_000


def frequent_keys(rows: DataFrame, key: str, count: int) -> Column:
    """Whether a row's whole-number ``key`` is one that holds about one in ``FREQUENT`` of all ``count`` rows or more.

    Keys are counted on a sample, and keys of few rows are never frequent. This
    serves to plan the work: whoever splits a table by it must treat both parts alike.
    """
    sample = rows.select(key).sample(min(1.0, SAMPLED_ROWS / max(count, 1)), 1)
    least = max(LEAST_FREQUENT, -(-min(count, SAMPLED_ROWS) // FREQUENT))
    # at most FREQUENT keys, so they fit in the plan
    found = sorted(r[0] for r in sample.groupBy(key).count().where(F.col("count") >= least).select(key).collect())
    return F.expr(f"{key} in ({', '.join(f'{k}L' for k in found)})") if found else F.lit(False)


def share_file(spark: SparkSession, label: str, data: bytes) -> str:
    """Put a small file where every task gets a local copy; returns its name for SparkFiles.

    The file lies in the shared folder, so executors that join later fetch it too.
    """
    name = f"{label}-{uuid.uuid4().hex}"
    path = f"{new_run_dir(spark, label)}/{name}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(target)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path)
    return name
