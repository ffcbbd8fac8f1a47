"""Mixing sources over the course of a training run.

Each source has a weight that changes over training time, from 0 at the start
to 1 at the end, as a line through given points. The weight's integral sets how
many words the mix takes from the source; inverting the words demanded so far
gives each document the moment at which the mix reaches it. Sorting by that
moment gives the order of training.

All steps are DataFrame functions. Documents of one source are spread over
buckets by a hash, so a source of any size is numbered in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remodel.session import cut_lineage

BUCKET_ROWS = 20_000
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_schedules(sources: DataFrame, weights: tuple[float, ...], swing: float = 0.5) -> DataFrame:
    """A schedule for each ``source``: the weights repeat over the sources by code point, null last.

    Every weight moves along a line around its mean, up for one source and down for
    the next, by ``swing`` of it, so the integral over the run is the weight itself.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row a source
    mean = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    turn = F.when(place % 2 == 0, F.lit(swing)).otherwise(F.lit(-swing))
    return sources.select("source", (mean * (1 - turn)).alias("start_weight"), (mean * (1 + turn)).alias("end_weight"))


def source_targets(sizes: DataFrame, schedules: DataFrame, share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``. The sources share ``share``
    times all words by the integral of their weights. None exceeds ``most``
    times its own size; what is over goes to the others by weight. With the
    sources in ascending order of size by weight, those before a point are at
    their limit and the rest share what is left, so no repetition is needed.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    joined = sizes.withColumnRenamed("source", "_source").join(
        schedules, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    limited = joined.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most))})
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())  # one row a source
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = limited.withColumn("level", level)
    # the first source below its limit sets the level for all that follow; it only falls from there
    full = F.col("limit") <= F.col("weight") * F.col("level")
    common = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", "start_weight", "end_weight", F.when(
        full, F.col("limit")).otherwise(F.col("weight") * common).alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...], share: float, most: float,
             doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row a document: its size, its source's target, and what the mix takes of it.

    Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``taken`` (words, repeats counted), ``copies`` (times the mix reaches it)
    and ``moments`` (when, between 0 and 1). The order within a source is a hash of
    id and text. The mix goes round a source until its target is met, so the
    document at the end may give only part of its words.

    Null and empty texts have size 0 and are taken with the words around them
    at no cost. Rows that agree in id, text and source are equal and may stand in any order.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                       word_count(text).alias("size"), F.xxhash64(doc_id, text).alias("place"))
    rows = cut_lineage(rows)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sizes.drop("rows"), cyclic_schedules(sizes.select("source"), weights), share, most)

    # A bucket is an even slice of the hash range; a source gets more of them the more rows it has.
    biggest = sizes.agg(F.max("rows")).first()[0] or 0
    buckets = biggest // BUCKET_ROWS + 1
    bucketed = rows.withColumn("bucket", F.floor(
        (F.col("place") / F.lit(2.0 ** 64) + 0.5) * buckets).cast("long"))
    totals = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("in_bucket"))
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                            F.coalesce(F.sum("in_bucket").over(ahead), F.lit(0)).alias("offset"))
    numbered = bucketed.withColumn("before", F.coalesce(F.sum("size").over(
        Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = numbered.join(offsets, (F.col("bucket") == F.col("_bucket")) & F.col("source").eqNullSafe(
        F.col("_source"))).drop("_source", "_bucket").withColumn("begin", F.col("before") + F.col("offset"))
    mixed = placed.withColumnRenamed("source", "_source").join(
        targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")

    # Round r takes the words from r * source_size on; the document's part of each round ends at the target.
    wanted = F.round("target").cast("long")
    rounds = F.sequence(F.lit(0), F.lit(max(0, int(-(-most // 1)) - 1)))
    starts = F.filter(F.transform(rounds, lambda r: F.col("begin") + r * F.col("source_size")),
                      lambda at: at < wanted)
    taken = F.aggregate("starts", F.lit(0).cast("long"),
                        lambda sum_, at: sum_ + F.least(F.col("size"), wanted - at))
    return mixed.withColumn("starts", starts).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
        F.size("starts").alias("copies"), F.transform("starts", _moment).alias("moments"), "place")


def _moment(words: Column) -> Column:
    """When a source's demand reaches ``words``.

    The weight runs from a to b, so the demand up to time t is the target times
    (a t + (b - a) t² / 2) over (a + b) / 2; this solves it for t.
    """
    a, b = F.col("start_weight"), F.col("end_weight")
    part = words / F.col("target") * (a + b) / 2
    return F.least(F.lit(1.0), 2 * part / (a + F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) * part))))


def mix_documents(docs: DataFrame, weights: tuple[float, ...], share: float, most: float,
                  doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents in training order, each as often as the mix reaches it, whole and with all its columns.

    Rows are sorted over range partitions, so a written table holds them in
    order of file and row (see :func:`written_position`). Columns of any name
    may stand beside the three that are read. Rows that agree in id, text and
    source are taken equally often. An empty table gives an empty table.
    """
    plan = plan_mix(docs, weights, share, most, doc_id, text, source).where("copies > 0")
    # equal rows share a plan row; one for each keeps the join from multiplying them
    reached = plan.dropDuplicates(["doc_id", "source", "place"]).select(
        F.col("doc_id").alias("_mix_id"), F.col("source").alias("_mix_source"), F.col("place").alias("_mix_place"),
        F.col("moments").alias("_mix_moments"))
    same = (F.col("_mix_own_place") == F.col("_mix_place")) & docs[doc_id].eqNullSafe(F.col("_mix_id")) \
        & docs[source].eqNullSafe(F.col("_mix_source"))
    return docs.withColumn("_mix_own_place", F.xxhash64(doc_id, text)).join(reached, same) \
        .withColumn("_mix_moment", F.explode("_mix_moments")) \
        .orderBy("_mix_moment", "_mix_place").select(*docs.columns)


def written_position(docs: DataFrame) -> Column:
    """A number that ascends in the order in which the rows of a sorted table were written.

    ``docs`` is read from Parquet. Spark reads files in any order, but numbers
    them as they were written, and each row knows its file and its place there.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    piece = F.coalesce(F.regexp_extract("_metadata.file_name", r"-c(\d+)\.", 1).try_cast("long"), F.lit(0))
    return (part * F.lit(1 << 42) + piece * F.lit(1 << 32) + F.col("_metadata.row_index")).alias("position")
