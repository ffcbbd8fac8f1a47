"""Operators on typed items (``entities``) and their key/value properties.

Every operator takes DataFrames and returns new ones; inputs are never
modified. Type and name matching is exact: case-sensitive, no trimming, and a
NULL never matches. All work is built-in Spark expressions, so filters reach
the Parquet scan and the plans stay inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.functions import values
from remodel.operators.ids import assign_ids, key_stats, next_id

PROPERTY_VALUE_COLUMNS = ("string_value", "boolean_value", "integer_value", "date_value")
_VALUE_TYPES = {"string_value": T.StringType(), "boolean_value": T.BooleanType(),
                "integer_value": T.IntegerType(), "date_value": T.TimestampNTZType()}


def compose_renames(pairs) -> dict[str, str]:
    """Compose an ordered list of ``(old, new)`` renames into one lookup.

    Each rename acts on the result of the earlier ones, so A->B then B->C sends
    both A and B to C, and A->B then B->A sends both to A. The lookup holds
    every named type whose final value differs from its start; other types map
    to themselves. Its size is bounded by the number of renames.
    """
    named = []
    for old, new in pairs:
        for t in (old, new):
            if t not in named:
                named.append(t)
    final = {}
    for start in named:
        current = start
        for old, new in pairs:
            if current == old:
                current = new
        if current != start:
            final[start] = current
    return final


def lookup_column(col: Column, lookup: dict[str, str]) -> Column:
    """``col`` mapped through a small rename lookup; unmatched values (and NULL) stay."""
    if not lookup:
        return col
    expr = None
    for old, new in lookup.items():
        expr = (F.when(col == F.lit(old), F.lit(new)) if expr is None
                else expr.when(col == F.lit(old), F.lit(new)))
    return expr.otherwise(col)


def rename_type(entities: DataFrame, old: str, new: str, col: str = "ci_type") -> DataFrame:
    """Items whose type equals ``old`` take ``new``; nothing else changes."""
    return entities.withColumn(col, lookup_column(F.col(col), {old: new} if old != new else {}))


def remap_types(entities: DataFrame, pairs, col: str = "ci_type") -> DataFrame:
    """Apply an ordered list of renames in one pass through their composition."""
    return entities.withColumn(col, lookup_column(F.col(col), compose_renames(list(pairs))))


def ids_of_type(entities: DataFrame, ci_type: str) -> DataFrame:
    """Ids of the items of one type, as ``ci_id`` (ids are unique in ``entities``)."""
    return entities.filter(F.col("ci_type") == F.lit(ci_type)).select(F.col("id").alias("ci_id"))


def _mark_type(properties: DataFrame, entities: DataFrame, ci_type: str) -> DataFrame:
    """Properties with a ``_hit`` flag telling that their item has the type.

    A left join to the item ids of the type; Catalyst and adaptive execution
    choose a broadcast when that side turns out small, a sort-merge otherwise.
    """
    hits = ids_of_type(entities, ci_type).distinct().withColumn("_hit", F.lit(True))
    return properties.join(hits, "ci_id", "left")


@dataclass
class CopyResult:
    """The copies made by :func:`copy_entities`."""

    entities: DataFrame      # the new item rows only, with ``source_id``
    id_map: DataFrame        # (source_id, id) for every copied item
    count: int               # number of copies


def copy_entities(entities: DataFrame, old: str, new: str, suffix: str,
                  start_id: int | None = None) -> CopyResult:
    """Clone the items of type ``old`` as type ``new`` with fresh ids.

    ``name`` and ``path`` get the suffix; the other columns are copied as they
    are, ``parent_id`` included. New ids follow ``max(id) + 1`` in ascending
    source id. Properties are not copied (see :func:`copy_properties`).
    """
    start = next_id(entities) if start_id is None else start_id
    source = entities.filter(F.col("ci_type") == F.lit(old)).withColumnRenamed("id", "source_id")
    stats = key_stats(source, "source_id")
    numbered = assign_ids(source, "source_id", start, "id", stats=stats)
    copies = (numbered
              .withColumn("ci_type", F.lit(new))
              .withColumn("name", F.concat(F.col("name"), F.lit(suffix)))
              .withColumn("path", F.concat(F.col("path"), F.lit(suffix))))
    cols = ["id", "source_id"] + [c for c in entities.columns if c != "id"]
    copies = copies.select(*cols)
    return CopyResult(copies, copies.select("source_id", "id"), stats[2])


def copy_properties(properties: DataFrame, id_map: DataFrame, start_id: int | None = None
                    ) -> DataFrame:
    """Clone the property rows of copied items onto their copies.

    New row ids follow ``max(id) + 1`` in ascending source row id; ``source_id``
    is the copied row's id and ``ci_id`` the copy's item id.
    """
    start = next_id(properties) if start_id is None else start_id
    src = properties.join(id_map.select(F.col("source_id").alias("ci_id"), F.col("id").alias("_new_ci")),
                          "ci_id", "inner")
    numbered = assign_ids(src.withColumnRenamed("id", "source_id"), "source_id", start, "id")
    rest = [c for c in properties.columns if c not in ("id", "ci_id")]
    return numbered.select("id", "source_id", F.col("_new_ci").alias("ci_id"), *rest)


def delete_entities(entities: DataFrame, properties: DataFrame, ci_type: str):
    """Drop the items of a type and their property rows. Children stay as they are.

    Returns ``(entities_left, properties_left, deleted_entities, deleted_properties)``.
    """
    is_type = F.col("ci_type") == F.lit(ci_type)
    deleted = entities.filter(is_type)
    kept = entities.filter(~F.coalesce(is_type, F.lit(False)))
    gone_ids = deleted.select(F.col("id").alias("ci_id")).distinct()
    props_left = properties.join(gone_ids, "ci_id", "left_anti").select(*properties.columns)
    props_gone = properties.join(gone_ids, "ci_id", "left_semi")
    return kept, props_left, deleted, props_gone


def property_rows_to_add(entities: DataFrame, properties: DataFrame, ci_type: str,
                         name: str, args: dict, start_id: int | None = None) -> DataFrame:
    """One new property row per item of a type; see :func:`new_property_rows`."""
    return new_property_rows(entities, properties, ci_type, name, args, start_id)[0]


def new_property_rows(entities: DataFrame, properties: DataFrame, ci_type: str,
                      name: str, args: dict, start_id: int | None = None) -> tuple[DataFrame, int]:
    """One new property row per item of a type, holding one typed constant.

    The constant is the first of string, boolean, integer and date value given
    in ``args``, parsed once here (a bad constant fails before any job runs).
    Adds are not idempotent: an item that already has the name gets another row.
    """
    value_cols = property_value_columns(name, args)
    start = next_id(properties) if start_id is None else start_id
    targets = ids_of_type(entities, ci_type)
    stats = key_stats(targets, "ci_id")
    numbered = assign_ids(targets, "ci_id", start, "id", stats=stats)
    return numbered.select("id", "ci_id", *value_cols), stats[2]


def property_value_columns(name: str, args: dict) -> list:
    """``name`` and the four value columns of an added property row, as literals.

    The constant is the first of string, boolean, integer and date value given
    in ``args``, parsed here once; the other three columns are NULL.
    """
    column, constant = values.property_constant(args)
    if column == "date_value":
        # Through text, so the wall-clock value never depends on a time zone.
        constant = constant.isoformat(sep=" ")
    cols = [F.lit(name).alias("name")]
    for c in PROPERTY_VALUE_COLUMNS:
        value = F.lit(constant) if c == column else F.lit(None)
        cols.append(value.cast(_VALUE_TYPES[c]).alias(c))
    return cols


def add_property(entities: DataFrame, properties: DataFrame, ci_type: str, name: str,
                 args: dict) -> tuple[DataFrame, DataFrame]:
    """Returns ``(properties with the new rows, the new rows)``."""
    added = property_rows_to_add(entities, properties, ci_type, name, args)
    return properties.unionByName(added, allowMissingColumns=True), added


def rename_property(properties: DataFrame, entities: DataFrame, ci_type: str, old: str,
                    new: str) -> DataFrame:
    """Rename property ``old`` to ``new`` on items of one type; values untouched.

    The result carries a boolean ``_renamed`` column for counting; drop it
    before writing.
    """
    marked = _mark_type(properties, entities, ci_type)
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("name") == F.lit(old))
    hit = F.coalesce(hit, F.lit(False))
    return (marked.withColumn("_renamed", hit)
            .withColumn("name", F.when(F.col("_renamed"), F.lit(new)).otherwise(F.col("name")))
            .select(*properties.columns, "_renamed"))


def delete_property(properties: DataFrame, entities: DataFrame, ci_type: str, name: str):
    """Remove every row of one property name on items of one type.

    Returns ``(properties_left, properties_removed)``.
    """
    hits = (ids_of_type(entities, ci_type).distinct()
            .withColumn("name", F.lit(name)))
    left = properties.join(hits, ["ci_id", "name"], "left_anti").select(*properties.columns)
    gone = properties.join(hits, ["ci_id", "name"], "left_semi")
    return left, gone
