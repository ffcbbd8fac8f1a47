"""Session settings the jobs rely on, and the shared folder for run output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# What Python is handed at once. Spark's own limits let a task's memory grow with its rows up to 10,000 documents.
ARROW_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
                 "spark.sql.execution.arrow.maxBytesPerBatch": "4194304"}

# Settings suited to migration jobs: adaptive execution re-plans joins from
# runtime sizes (a small matched-id side becomes a broadcast, a skewed key is
# split), and Arrow batches stay small enough for very large documents.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **ARROW_BATCHES,
}


# Largest key table (one key and a few small columns per row, such as the
# documents a mapping selects or the items of the types it names) that jobs
# broadcast explicitly, after counting it; larger ones are broadcast as bitmaps
# of keys or joined by shuffle.
BROADCAST_ROWS = 2_000_000
# Most memory that such bitmaps take: a bit for each of two billion keys.
BITMAP_BYTES = 1 << 28


def builder(master: str | None = None, app_name: str = "remodel") -> SparkSession.Builder:
    """A session builder with :data:`RECOMMENDED_CONF` and the web UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b.config("spark.ui.enabled", "false")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Lineage cuts and run folders live there, never on a machine-local disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session has no cluster: its own scratch folder is shared by all tasks.
        import tempfile
        path = tempfile.mkdtemp(prefix="remodel-local-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/remodel-{label}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Write a frame as a Parquet table in the shared folder and read it back.

    Used between steps of long chained plans (inserts, iterative walks) so the
    plan stays small and a lost executor re-reads the table instead of
    recomputing the chain. Unlike an RDD checkpoint this computes the frame
    once, and the table keeps Parquet's column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/remodel-stage-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cut_lineage_counted(df):
    """:func:`cut_lineage` that also returns the number of rows written.

    The count is observed while the table is written, so it costs no second
    job over the data.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/remodel-stage-{uuid.uuid4().hex}"
    seen = Observation(f"rows-{uuid.uuid4().hex}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), int(seen.get["rows"])


def cut_lineage_all(frames: dict) -> dict:
    """:func:`cut_lineage` for several frames, written as concurrent jobs."""
    from concurrent.futures import ThreadPoolExecutor
    names = list(frames)
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(names)))) as pool:
        written = list(pool.map(lambda n: cut_lineage(frames[n]), names))
    return dict(zip(names, written))


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in small batches, so that a task's memory depends neither on their number nor on how long they are."""
    for key, most in ARROW_BATCHES.items():
        spark.conf.set(key, most)


def spread(df):
    """Make a frame ready for Python-heavy work: small batches, and one partition per core if it is small.

    A table too small for one scan partition per core would otherwise run its
    kernel in a few tasks. Larger tables are split by the scan and never moved.
    """
    bound_batches(df.sparkSession)
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return df if size >= cores * split else df.repartition(cores)
