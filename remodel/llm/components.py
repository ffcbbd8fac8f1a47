"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remodel.llm.shared import FREQUENT
from remodel.session import cut_lineage, cut_lineage_counted


def _towards_least(edges: DataFrame, least: DataFrame, count: int) -> DataFrame:
    """Hang each edge's other end on the ``least`` node around ``node``.

    ``least`` has the number of ``links`` of each node. Nodes with a large share
    of all ``count`` links are broadcast, so their edges need not meet in one task.
    """
    hub = F.col("links") * FREQUENT >= count
    hubs = F.broadcast(least.where(hub).select("node", "least"))
    rest = edges.join(hubs, "node", "left_anti").join(least.where(~hub).select("node", "least"), "node")
    return edges.join(hubs, "node").unionByName(rest).select(F.col("other").alias("node"), F.col("least").alias("other"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any path.

    ``links`` has the long columns ``a`` and ``b``; nodes without links are
    left out. Every round hangs neighbours on the smallest node around, first
    the larger and then the smaller ones, until each component is one star;
    the number of rounds grows with the logarithm of the longest path.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")) \
        .where("node <> other").distinct()
    edges, count = cut_lineage_counted(edges)
    seen = None
    while count:
        both = edges.union(edges.select(F.col("other"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"),
                                          F.count("*").alias("links"))
        large = _towards_least(both.where("other > node"), least, count).distinct()
        large = cut_lineage(large)
        least = large.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("links"))
        small = _towards_least(large, least, count).where("node <> other").union(least.select("node", "least")).distinct()
        edges = cut_lineage(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, count = state, state[0]
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(roots)
