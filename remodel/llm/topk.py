"""Exact search for the largest inner products.

Candidates are compared in blocks, longest vectors first. All vectors are
turned by a rotation that puts most of their length into the first few
components (from the singular vectors of the whole table). The inner product
over those components plus the product of the remaining lengths bounds the
full inner product, so most candidates are passed over without computing it.
What remains is computed exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remodel.llm import vectors
from remodel.session import cut_lineage

QUERY_ROWS = 2048
STEP = 512
LEADING = 24


def _rotation(rows: DataFrame, width: int) -> np.ndarray:
    """Singular vectors of all rows, strongest first: one sum of ``width`` squared numbers for each task."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = vectors.matrix(batch.column(0), width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.reshape(-1))], ["at", "x"])

    sums = rows.select("v").mapInArrow(products, "at long, x double").groupBy("at").agg(F.sum("x").alias("x"))
    squares = np.zeros(width * width)
    got = sums.toPandas()
    squares[got["at"]] = got["x"]
    return np.linalg.eigh(squares.reshape(width, width))[1][:, ::-1]


def _best(query: np.ndarray, item: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best entries, in order: high scores first, then small ids."""
    order = np.lexsort((item, -score, query))
    sorted_query = query[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
    return order[rank < k]


def _search(width: int, rotation: np.ndarray, k: int):
    def search(pair: pa.Table) -> pa.Table:
        """The best candidates of one block for each query of another."""
        asks = pair.column("asks").to_numpy(zero_copy_only=False)
        row, item = pair.column("row").to_numpy(), pair.column("vec_id").to_numpy()
        floor = pair.column("floor").to_numpy(zero_copy_only=False)
        values = vectors.matrix(pair.column("v"), width)
        turned, length = values @ rotation, np.linalg.norm(values, axis=1)
        tail = np.linalg.norm(turned[:, LEADING:], axis=1)
        ask, give = np.flatnonzero(asks), np.flatnonzero(~asks)
        give = give[np.argsort(-length[give], kind="stable")]
        least = np.nan_to_num(floor[ask], nan=-np.inf)
        query = found = np.zeros(0, np.int64)
        score = np.zeros(0, np.int64)
        for at in range(0, len(give), STEP):
            part = give[at:at + STEP]
            # rounding in the bound is far below one; scores are whole numbers
            going = np.flatnonzero(length[ask] * length[part[0]] + 0.5 >= least)
            if not len(going):
                break
            q = ask[going]
            bound = turned[q, :LEADING] @ turned[part, :LEADING].T + tail[q, None] * tail[part]
            i, j = np.nonzero(bound + 0.5 >= least[going][:, None])
            i, j = going[i], part[j]
            apart = row[ask[i]] != row[j]
            i, j = i[apart], j[apart]
            exact = np.einsum("ij,ij->i", values[ask[i]].astype(np.int64), values[j].astype(np.int64))
            query, found, score = (np.concatenate(x) for x in ((query, i), (found, j), (score, exact)))
            kept = _best(query, item[found], score, k)
            query, found, score = query[kept], found[kept], score[kept]
            full = np.flatnonzero(np.bincount(query, minlength=len(ask)) == k)
            least[full] = np.maximum(least[full], score[np.searchsorted(query, full, "right") - 1])
        return pa.table({"query": row[ask[query]], "query_id": item[ask[query]], "vec_id": item[found], "score": score})

    return search


def top_products(table: DataFrame, queries: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "v") -> DataFrame:
    """The ``k`` largest inner products of each query row with all other rows.

    ``vector`` holds whole numbers, with products below 2 ** 63. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id. Rows without an id, and null or non-finite vectors, take no
    part. A shorter vector counts as ending in zeros. Rows that repeat an id are rows of their own.
    """
    rows = table.where(F.col(vec_id).isNotNull() & vectors.usable(vector)).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("long").alias("vec_id"),
        F.col(vector).cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asked"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    rows = cut_lineage(rows.withColumn("length", length))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    search = _search(width, _rotation(rows, width), k)
    out = "query long, query_id long, vec_id long, score long"
    # longest first; a small random part keeps equal lengths apart, zero and very large ones too. It only adds to
    # the length, so a block's edge still bounds the lengths in it.
    apart = vectors.spread(F.col("row")) * 1e-6 * (1 + F.col("length"))
    cut = vectors.cut_blocks(rows.withColumn("key", -F.col("length") - apart))
    given = cut.rows.select("row", "vec_id", "v", "block", "length", F.lit(False).alias("asks"), F.lit(None).cast("double").alias("floor"))
    blocks = len(cut.edges) - 1
    asked = rows.where("asked")
    parts = -(-asked.count() // QUERY_ROWS) or 1
    asks = asked.select("row", "vec_id", "v", "length", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part"))

    def compare(asks: DataFrame, given: DataFrame) -> DataFrame:
        dealt = given.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        columns = ["block", "part", "row", "vec_id", "v", "asks", "floor"]
        return asks.select(columns).union(dealt.select(columns)).groupBy("block", "part").applyInArrow(search, out)

    # The longest vectors give every query a first limit, which the other blocks have to reach.
    none = F.lit(None).cast("double")
    first = cut_lineage(compare(asks.withColumns({"block": F.lit(0), "asks": F.lit(True), "floor": none}),
                                given.where("block = 0")))
    found = first
    if blocks > 1:
        limits = first.groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor"))
        longest = F.element_at(F.lit([float(-e) for e in cut.edges[1:-1]]), F.col("block"))
        rest = asks.join(limits, F.col("row") == F.col("query"), "left").withColumns(
            {"asks": F.lit(True), "block": F.explode(F.sequence(F.lit(1), F.lit(blocks - 1)))}).where(
            F.col("floor").isNull() | (F.col("length") * longest * 1.00001 + 1 >= F.col("floor")))
        found = first.union(compare(rest, given.where("block > 0")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
