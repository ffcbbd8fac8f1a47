"""Loading mappings from the ``mapping_files`` table.

A mapping is configuration, one small JSON body per row. Jobs that run a
mapping read its one row and build the action list on the driver; queries
about mappings themselves (checks, rename lookups) parse the bodies on the
executors so their work follows the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.actions import Mapping, validate_body

# The parts of a stored mapping body that Spark reads natively.
BODY_SCHEMA = T.StructType([
    T.StructField("systemType", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("actions", T.ArrayType(T.StructType([
        T.StructField("order", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ]))),
])


def load_mapping(mapping_files: DataFrame, mapping_id: int) -> Mapping:
    """The action list of one mapping (one row of configuration)."""
    row = (mapping_files.filter(F.col("mapping_id") == F.lit(mapping_id))
           .select("system_type", "body").first())
    if row is None:
        raise KeyError(f"no mapping {mapping_id}")
    return Mapping.from_json(row["body"], row["system_type"])


def sorted_actions(mapping_files: DataFrame) -> DataFrame:
    """One row per action of every mapping, with its 1-based ``step`` after the
    stable sort by order (a missing order is the list position)."""
    parsed = mapping_files.select(
        "mapping_id", F.from_json("body", BODY_SCHEMA).alias("doc"))
    exploded = parsed.select("mapping_id", F.posexplode("doc.actions").alias("pos", "a"))
    keyed = exploded.select(
        "mapping_id",
        F.coalesce(F.col("a.order"), F.col("pos") + 1).alias("order_key"),
        F.col("pos"),
        F.lower(F.trim(F.col("a.type"))).alias("type"),
        F.lower(F.trim(F.col("a.action"))).alias("action"),
        F.col("a.message").alias("message"),
        F.col("a.properties").alias("properties"))
    # A mapping holds a handful of actions: the sort window runs per mapping.
    w = Window.partitionBy("mapping_id").orderBy("order_key", "pos")
    return keyed.withColumn("step", F.row_number().over(w).cast("int"))


def rename_lookup(mapping_files: DataFrame, mapping_id: int) -> DataFrame:
    """From each type a mapping's type renames name, to the type it ends as.

    Renames run in sorted order, each acting on the results of the earlier
    ones; a type no rename changes maps to itself. Computed with a fold over
    the rename list on the executors.
    """
    acts = (sorted_actions(mapping_files.filter(F.col("mapping_id") == F.lit(mapping_id)))
            .filter((F.col("type") == "ci") & (F.col("action") == "update"))
            .select("mapping_id", "step",
                    F.col("properties")["oldValue"].alias("old"),
                    F.col("properties")["newValue"].alias("new")))
    chains = acts.groupBy("mapping_id").agg(
        F.array_sort(F.collect_list(F.struct("step", "old", "new"))).alias("renames"))
    named = acts.select("mapping_id", F.explode(F.array("old", "new")).alias("from_type")).distinct()
    folded = F.aggregate(
        "renames", F.col("from_type"),
        lambda acc, r: F.when(acc == r["old"], r["new"]).otherwise(acc))
    return (named.join(chains, "mapping_id")
            .select("from_type", folded.alias("to_type")))


def validate_mappings(mapping_files: DataFrame) -> DataFrame:
    """Check every mapping completely: pairs, required arguments, constants.

    The check runs per row on the executors with the same rules a migration
    applies before it starts.
    """
    result = T.StructType([T.StructField("actions", T.IntegerType()),
                           T.StructField("bad_step", T.IntegerType())])

    @F.pandas_udf(result)
    def check(bodies, systems):
        import pandas as pd
        rows = [validate_body(b, s) for b, s in zip(bodies, systems)]
        return pd.DataFrame({"actions": [r[0] for r in rows],
                             "bad_step": pd.array([r[1] for r in rows], dtype="Int32")})

    checked = mapping_files.select("mapping_id", check("body", "system_type").alias("r"))
    return checked.select("mapping_id", F.col("r.actions").alias("actions"),
                          F.col("r.bad_step").isNull().alias("valid"),
                          F.col("r.bad_step").alias("bad_step"))
