"""Publishing migrated tables: complete snapshots, resumable runs, merges, diffs.

Parquet tables cannot be updated in place, and a migration must never modify
its inputs, so results are published as a new snapshot folder:

* every table is written under the folder, then a completion marker last;
* a folder that already exists is never written into;
* readers trust a folder only when its marker is there.

A resumable run keeps each attempt in its own subfolder and writes the run's
marker, naming the attempt that finished, only after every table of that
attempt is written. A rerun after a failure starts a fresh attempt and ignores
the partial one; a run whose marker exists is read back, never rewritten.
Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_COMPLETE"
PART = "_held"  # boolean column by which a table is written in two parts


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system Spark is configured for."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _write_marker(spark: SparkSession, folder: str, info: dict) -> None:
    (spark.createDataFrame([(json.dumps(info, sort_keys=True),)], "info string")
     .coalesce(1).write.mode("errorifexists").text(f"{folder}/{MARKER}"))


def _read_marker(spark: SparkSession, folder: str) -> dict | None:
    marker = f"{folder}/{MARKER}"
    if not path_exists(spark, f"{marker}/_SUCCESS"):
        return None
    return json.loads(spark.read.text(marker).first()["value"])


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a snapshot or run folder carries its completion marker."""
    return _read_marker(spark, folder) is not None


def _write_all(tables: dict[str, DataFrame], base: str) -> None:
    """Write the tables as concurrent Spark jobs, so small tables do not leave
    the cluster idle while a large one finishes; any failure is raised."""
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, df = item
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(PART) if PART in df.columns else writer).parquet(f"{base}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(4, len(tables)))) as pool:
        for _ in pool.map(write, tables.items()):
            pass


def write_snapshot(tables: dict[str, DataFrame], folder: str, info: dict | None = None,
                   onto: str | None = None) -> str:
    """Write every table under a new folder, then the completion marker.

    Refuses a folder that already exists, so inputs and earlier snapshots are
    never overwritten. A table with the boolean column ``PART`` is written in
    two parts. ``onto`` names an earlier snapshot: such tables then also hold
    its first part (False), read from where it lies, so that adding a few rows
    to a large snapshot doesn't copy it.
    """
    spark = next(iter(tables.values())).sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(f"snapshot folder already exists: {folder}")
    earlier = _read_marker(spark, onto)["parts"] if onto else {}
    _write_all(tables, folder)
    parts = {}
    for name, df in tables.items():
        if PART in df.columns:
            own = {str(held).lower(): f"{folder}/{name}/{PART}={str(held).lower()}" for held in (False, True)}
            parts[name] = {"schema": df.drop(PART).schema.json(), "true": [own["true"]],
                           "false": [*earlier.get(name, {}).get("false", []), own["false"]]}
    _write_marker(spark, folder, {"tables": sorted(tables), "parts": parts, **(info or {})})
    return folder


def read_part(spark: SparkSession, folder: str, name: str, *held: bool) -> DataFrame:
    """One or both parts of a table that was written in parts."""
    part = _read_marker(spark, folder)["parts"][name]
    schema = T.StructType.fromJson(json.loads(part["schema"]))
    paths = [p for h in held for p in part[str(h).lower()] if path_exists(spark, p)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of a completed snapshot; a folder without marker is refused."""
    marker = _read_marker(spark, folder)
    if marker is None:
        raise FileNotFoundError(f"no complete snapshot at {folder}")
    base = f"{folder}/{marker['attempt']}" if "attempt" in marker else folder
    parts = marker.get("parts", {})
    return {name: read_part(spark, folder, name, False, True) if name in parts else spark.read.parquet(f"{base}/{name}")
            for name in marker["tables"]}


def run_resumable(spark: SparkSession, run_folder: str, build) -> dict[str, DataFrame]:
    """Publish the tables ``build()`` returns into ``run_folder`` exactly once.

    If the run already has its marker, it is read back and nothing is written.
    Otherwise a fresh attempt subfolder is written in full and the run marker,
    naming it, goes last. Partial attempts from interrupted runs are ignored.
    """
    if is_complete(spark, run_folder):
        return read_snapshot(spark, run_folder)
    tables = build()
    attempt = f"attempt-{uuid.uuid4().hex}"
    _write_all(tables, f"{run_folder}/{attempt}")
    _write_marker(spark, run_folder, {"tables": sorted(tables), "attempt": attempt})
    return read_snapshot(spark, run_folder)


def merge_by_key(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Upsert: rows whose key is in the delta take the delta's columns; the rest stay.

    Expressed as one left join of the target to the delta, so no row is added
    or lost and applying the same delta again gives the same result. Delta keys
    must be unique.
    """
    changed = [c for c in delta.columns if c != key]
    d = delta.select(key, *[F.col(c).alias(f"_delta_{c}") for c in changed],
                     F.lit(True).alias("_in_delta"))
    joined = target.join(d, key, "left")
    cols = [F.when(F.col("_in_delta"), F.col(f"_delta_{c}")).otherwise(F.col(c)).alias(c)
            if c in changed else F.col(c) for c in target.columns]
    return joined.select(*cols)


def diff_by_key(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Counts of keys only after (inserted), only before (deleted) and in both
    with any column different, NULL equal to NULL (changed)."""
    cols = [c for c in before.columns if c != key and c in after.columns]
    b = before.select(key, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(key, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full_outer")
    return j.agg(
        F.count_if(F.col("_in_a") & F.col("_in_b").isNull()).alias("inserted"),
        F.count_if(F.col("_in_b") & F.col("_in_a").isNull()).alias("deleted"),
        F.count_if(F.col("_in_a") & F.col("_in_b") & ~F.col("_a").eqNullSafe(F.col("_b"))).alias("changed"))


def stage_for_database(tables: dict[str, DataFrame], url: str, prefix: str = "stage_",
                       properties: dict | None = None, num_partitions: int | None = None) -> list:
    """Write tables into new staging tables of the repository database over JDBC.

    Each table goes to ``prefix + name`` and is created fresh (an existing
    staging table is an error); swapping staging tables in is left to the
    database owner. Writes run in parallel per partition.
    """
    written = []
    for name, df in tables.items():
        out = df if num_partitions is None else df.repartition(num_partitions)
        writer = out.write.format("jdbc").option("url", url).option("dbtable", prefix + name)
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        writer.mode("errorifexists").save()
        written.append(prefix + name)
    return written


# Short name for publishing a set of migrated tables.
write_tables = write_snapshot
