"""A Merkle manifest of a dataset, with a witness for every row.

Rows are leaves of one tree for each group, in order, and the groups' roots are
the leaves of a tree above them. A witness holds the digests beside a row's
path to the root, so anyone can check a row against the root alone.

Leaves are appended one after the other. When a run of ``RUN`` nodes is full it
becomes a node of the next level, and the witness of every leaf below it grows
by the run's other nodes. Aligned blocks of leaves are appended in parallel.
The blocks' roots are then appended in the same way, level by level, and what
their witnesses gain belongs to all leaves below them.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.session import cut_lineage, cut_lineage_counted

RUN = 16
LEVELS = 3
BLOCK = RUN ** LEVELS
ROWS_PER_RANGE = 200_000

WITNESS = T.ArrayType(T.StructType([T.StructField("at", T.IntegerType()), T.StructField("siblings", T.StringType())]))
_ARROW_WITNESS = pa.list_(pa.struct([("at", pa.int32()), ("siblings", pa.string())]))


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of values in order, each as its size in bytes, a colon and its text; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(leaf: Column, witness: str) -> Column:
    """The root that a leaf and its witness lead to."""
    def parent(digest: Column, step: Column) -> Column:
        cut = step["at"] * 64
        run = F.concat(F.substring(step["siblings"], F.lit(1), cut), digest,
                       F.substring(step["siblings"], cut + 1, F.lit(64 * RUN)))
        return F.sha2(run.cast("binary"), 256)
    return F.aggregate(witness, leaf, parent)


def siblings(witness: str) -> Column:
    """All digests of a witness as one text, from the leaf's run up to the root's."""
    return F.array_join(F.transform(witness, lambda step: step["siblings"]), "")


class Subtree:
    """A tree that takes leaves one by one and extends their witnesses as runs fill up."""

    def __init__(self, witnesses: bool = True):
        self.open: list[list[tuple[str, int, int]]] = [[]]  # per level: digest, first leaf, end of its leaves
        self.witness: list[list[dict]] | None = [] if witnesses else None
        self.leaves = 0

    def append(self, digest: str) -> None:
        if self.witness is not None:
            self.witness.append([])
        self.leaves += 1
        self._add(0, (digest, self.leaves - 1, self.leaves))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        if self.witness is not None:
            for at, (_, first, end) in enumerate(run):
                step = {"at": at, "siblings": "".join(digests[:at] + digests[at + 1:])}
                for leaf in range(first, end):
                    self.witness[leaf].append(step)
        self._add(level + 1, (sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def finish(self, levels: int | None = None) -> str:
        """Close the open runs and return the root, ``levels`` above the leaves or where one node remains."""
        level = 0
        while level != levels if levels is not None else sum(map(len, self.open)) > 1:
            if self.open[level]:
                self._close(level)
            level += 1
        return next(run[0][0] for run in reversed(self.open) if run)


def _grow(block: pa.Table, witnesses: bool) -> tuple[pa.Table, Subtree, str]:
    """Append one block's nodes in order; a block that others follow or precede ends at the blocks' common level."""
    block = block.take(pa.array(np.argsort(block.column("position").to_numpy(), kind="stable")))
    tree = Subtree(witnesses)
    for digest in block.column("digest").to_pylist():
        tree.append(digest)
    alone = block.column("total")[0].as_py() <= BLOCK
    return block, tree, tree.finish(None if alone else LEVELS)


def _block_root(block: pa.Table) -> pa.Table:
    first = block.slice(0, 1)
    _, _, root = _grow(block, False)
    total = -(-first.column("total")[0].as_py() // BLOCK)
    return pa.table({"tree": first.column("tree"), "position": first.column("block"), "total": pa.array([total]),
                     "digest": pa.array([root])})


def _extend(block: pa.Table, above: pa.Table) -> pa.Table:
    """The block's nodes with their witnesses, the part above the block's root included."""
    block, tree, _ = _grow(block, True)
    onward = above.column("witness")[0].as_py() if above.num_rows else []
    return block.drop_columns(["block"]).append_column(
        "witness", pa.array([steps + onward for steps in tree.witness], _ARROW_WITNESS))


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK).cast("long"))


def _number(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` and the tree's ``total``, in parallel over ranges."""
    rows, count = cut_lineage_counted(rows)
    ranges = rows.repartitionByRange(count // ROWS_PER_RANGE + 1, "tree", *order)
    dealt = cut_lineage(ranges.withColumn("range", F.spark_partition_id()))
    counts = dealt.groupBy("tree", "range").agg(F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("tree", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"),
                            F.sum("rows").over(tree).alias("total"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return dealt.withColumn("within", within).join(offsets, ["tree", "range"]).withColumn(
        "position", F.col("offset") + F.col("within") - 1).drop("range", "within", "offset")


def _tree_levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those, until every tree has one node."""
    levels = [nodes]
    schema = "tree string, position long, total long, digest string"
    while levels[-1].where("total > 1").limit(1).count():
        levels.append(cut_lineage(_blocks(levels[-1]).groupBy("tree", "block").applyInArrow(_block_root, schema)))
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with full witnesses; ``above`` has (tree, witness) of every tree's root."""
    if len(levels) == 1:
        return levels[0].join(above, "tree")
    tops = levels[-1].select("tree", F.col("position").alias("block")).join(above, "tree")
    for nodes in reversed(levels[:-1]):
        schema = T.StructType([*nodes.schema.fields, T.StructField("witness", WITNESS)])
        nodes = _blocks(nodes).groupBy("tree", "block").cogroup(tops.groupBy("tree", "block")).applyInArrow(
            _extend, schema)
        tops = nodes.select("tree", F.col("position").alias("block"), "witness")
    return nodes


def build_manifest(leaves: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to a table with one digest a row.

    Each group's leaves ascend by ``order``, nulls first, and equal ones by
    digest; groups ascend by name, the null one first. Every ``RUN`` consecutive
    nodes (the last ones may be fewer, even one) become the digest of their
    texts, until one remains. ``witness`` lists, for each level up to the root,
    the row's place in its run and the other digests of that run. All columns
    stay; columns of the three new names are replaced. An empty table gives an
    empty table.
    """
    rows = leaves.drop("subroot", "root", "witness")
    # the null group sorts first and is not the group without a name
    name = F.when(F.col(group).isNull(), "0").otherwise(F.concat(F.lit("1"), F.col(group).cast("string")))
    keyed = rows.select(name.alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"),
                        F.struct(*rows.columns).alias("row"))
    lower = _tree_levels(cut_lineage(_number(keyed, ["place", "digest"])))
    subroots = lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest")
    upper = _tree_levels(cut_lineage(_number(subroots, ["place"])))
    top = leaves.sparkSession.createDataFrame([("", [])], T.StructType([
        T.StructField("tree", T.StringType()), T.StructField("witness", WITNESS)]))
    root = upper[-1].select("digest").first()
    groups = cut_lineage(_descend(upper, top).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "witness"))
    full = _descend(lower, groups.select("tree", "witness"))
    return full.join(groups.select("tree", "subroot"), "tree").select(
        "row.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "witness")


def verify_rows(rows: DataFrame, group: str, order: str, digest: str = "leaf", found: str = "found") -> DataFrame:
    """Build a manifest over ``digest`` and check the digests ``found`` later against its root.

    Adds to :func:`build_manifest` the column ``folded_root``, to which the found
    digest (or the original one, where it is null) leads with the row's witness,
    and ``verified``, whether that is the root.
    """
    folded = fold(F.coalesce(found, digest), "witness")
    return build_manifest(rows, group, order, digest).withColumn("folded_root", folded) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
