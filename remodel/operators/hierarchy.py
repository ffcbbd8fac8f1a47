"""Walking the item tree through ``parent_id`` links, and copying parts of it.

Deleting the items of a type does not cascade to their children. To see what
such a delete leaves behind, every item is walked upward to its nearest
ancestor of that type. All items climb at once, and each round doubles the
distance: an item that has reached another takes over where that one has got
to. The number of rounds grows with the logarithm of the tree's height, and
items that have arrived, or whose walk has ended, take no further part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remodel.operators.entities import CopyResult
from remodel.operators.ids import assign_ids, next_id
from remodel.session import cut_lineage, cut_lineage_counted


def descendants_of_type(entities: DataFrame, ci_type: str) -> DataFrame:
    """``(id, ancestor_id, depth)`` for every item of another type below an item of ``ci_type``.

    ``depth`` counts parent steps to the nearest such ancestor (1 for a child).
    A parent that does not exist ends the walk, and so does a cycle.
    """
    is_type = F.coalesce(F.col("ci_type") == F.lit(ci_type), F.lit(False))
    start = cut_lineage(entities.where(is_type | F.col("parent_id").isNotNull()).select(
        "id", F.when(is_type, F.col("id")).otherwise(F.col("parent_id")).alias("ancestor_id"),
        F.when(is_type, 0).otherwise(1).alias("depth"), is_type.alias("arrived")))
    targets, climbing = [start.where("arrived")], start.where("not arrived")
    left = None
    while True:
        reached = reduce(DataFrame.unionByName, targets, climbing).select(
            F.col("id").alias("ancestor_id"), F.col("ancestor_id").alias("_next"),
            F.col("depth").alias("_more"), F.col("arrived").alias("_arrived"))
        moved = cut_lineage(climbing.drop("arrived").join(reached, "ancestor_id").select(
            "id", F.col("_next").alias("ancestor_id"), (F.col("depth") + F.col("_more")).alias("depth"),
            F.col("_arrived").alias("arrived")))
        targets.append(moved.where("arrived"))
        climbing = moved.where("not arrived")
        before, left = left, climbing.count()
        # every round ends some walk of finite length, so only cycles are left when none has ended
        if left in (0, before):
            break
    return reduce(DataFrame.unionByName, targets[1:]).select("id", "ancestor_id", "depth")


def copy_subtrees(entities: DataFrame, old: str, new: str, suffix: str) -> CopyResult:
    """Clone the items of type ``old`` together with everything below them.

    Tops are the items of that type without an ancestor of it (an item on a
    parent cycle is its own ancestor). A top's copy stays under its parent and
    gets the suffix on name and path. All other copies keep their name and hang
    on the copy of their parent, whose path theirs continues. Copies of items of
    type ``old`` take type ``new``. New ids follow ``max(id) + 1`` in ascending
    source id.

    The copies are found from the tops downwards, one round for each level;
    only items below an item of the type take part.
    """
    below = descendants_of_type(entities, old).select("id")
    typed = entities.filter(F.col("ci_type") == F.lit(old))
    inside = cut_lineage(below.union(typed.select("id")))
    tops = typed.join(inside.withColumnRenamed("id", "parent_id"), "parent_id", "left_anti").select(*entities.columns)
    part = cut_lineage(entities.join(inside, "id", "left_semi").select("id", "parent_id", "name"))
    level, count = cut_lineage_counted(tops.select(
        "id", F.concat("path", F.lit(suffix)).alias("_path"), F.lit(True).alias("_top")))
    levels = [level]
    while count:
        level, count = cut_lineage_counted(part.join(
            level.select(F.col("id").alias("parent_id"), F.col("_path").alias("_above")), "parent_id").select(
            "id", F.concat("_above", F.lit("/"), "name").alias("_path"), F.lit(False).alias("_top")))
        levels.append(level)
    copied = reduce(DataFrame.unionByName, levels)
    numbered = cut_lineage(assign_ids(copied.withColumnRenamed("id", "source_id"), "source_id", next_id(entities), "id"))
    ids = numbered.select("source_id", "id")
    copies = numbered.join(entities.withColumnRenamed("id", "source_id"), "source_id").join(
        ids.select(F.col("source_id").alias("parent_id"), F.col("id").alias("_parent")), "parent_id", "left")
    replaced = {"parent_id": F.when(F.col("_top"), F.col("parent_id")).otherwise(F.col("_parent")), "path": F.col("_path"),
                "name": F.when(F.col("_top"), F.concat("name", F.lit(suffix))).otherwise(F.col("name")),
                "ci_type": F.when(F.col("ci_type") == F.lit(old), F.lit(new)).otherwise(F.col("ci_type"))}
    rest = [replaced[c].alias(c) if c in replaced else F.col(c) for c in entities.columns if c != "id"]
    return CopyResult(copies.select("id", "source_id", *rest), ids, numbered.count())
