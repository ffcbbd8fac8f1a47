"""Reading a repository export: fixed schemas, live and archive stores.

The entity layout is ``entities`` plus ``ci_properties``. The document layout is
a live store (``configurations``, ``release_docs``, ``task_index``,
``task_backups``) and an archive store (``archive_releases``,
``archive_task_index``). Each table is read with its declared columns and
types; a missing or differently typed column fails the read, and columns beyond
the declared ones pass through untouched. Document columns stay ``binary`` and
are only opened by the document operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS, _BIN = T.TimestampNTZType(), T.BinaryType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "entities": _schema(("id", _L), ("ci_type", _S), ("name", _S), ("parent_id", _L),
                        ("token", _S), ("created_at", _TS), ("created_by", _S),
                        ("modified_at", _TS), ("modified_by", _S), ("path", _S),
                        ("secured_ci", _L)),
    "ci_properties": _schema(("id", _L), ("ci_id", _L), ("name", _S), ("string_value", _S),
                             ("boolean_value", _B), ("integer_value", _I), ("date_value", _TS)),
    "configurations": _schema(("ci_uid", _L), ("ci_type", _S), ("content", _BIN)),
    "release_docs": _schema(("ci_uid", _L), ("content", _BIN)),
    "task_index": _schema(("task_uid", _L), ("task_id", _S), ("release_uid", _L), ("task_type", _S)),
    "task_backups": _schema(("task_id", _S), ("ci_uid", _L), ("content", _BIN)),
    "archive_releases": _schema(("releaseid", _S), ("releasejson", _BIN)),
    "archive_task_index": _schema(("releaseid", _S), ("task_id", _S), ("tasktype", _S)),
    "mapping_files": _schema(("mapping_id", _L), ("system_type", _S), ("name", _S), ("body", _S)),
}

ENTITY_TABLES = ("entities", "ci_properties")
LIVE_TABLES = ("configurations", "release_docs", "task_index", "task_backups")
ARCHIVE_TABLES = ("archive_releases", "archive_task_index")
REPOSITORY_TABLES = ENTITY_TABLES + LIVE_TABLES + ARCHIVE_TABLES


class SchemaMismatch(ValueError):
    """A table whose declared columns are missing or typed differently."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check a frame against the declared schema of ``name``; keep extra columns."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    for f in declared.fields:
        if f.name not in found:
            raise SchemaMismatch(f"{name}: column {f.name} is missing")
        if found[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{name}: column {f.name} is {found[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}")
    extra = [c for c in df.columns if c not in declared.names]
    return df.select(*declared.names, *extra)


def table_path(root: str, name: str) -> str:
    """Where an export keeps one table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One export table from Parquet, checked against its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), name)


def read_store(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Several tables of one store, each checked against its schema."""
    return {name: read_table(spark, root, name) for name in names}


def read_repository(spark: SparkSession, live_root: str, archive_root: str | None = None
                    ) -> dict[str, DataFrame]:
    """Both stores of an export. The archive may live at its own location."""
    tables = read_store(spark, live_root, ENTITY_TABLES + LIVE_TABLES)
    tables.update(read_store(spark, archive_root or live_root, ARCHIVE_TABLES))
    return tables


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    properties: dict | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, predicates: list[str] | None = None) -> DataFrame:
    """One table straight from the repository database, read in parallel parts.

    Large tables need a numeric ``partition_column`` with bounds so that the
    scan is split across executors instead of running as one query. Tables with
    a text key, such as the archive's, take ``predicates``: SQL conditions that
    each select one part and together select every row once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load() if predicates is None else spark.read.jdbc(
        url, table, predicates=predicates, properties=properties)
    renamed = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    declared = SCHEMAS[name]
    casts = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in renamed.columns
             else F.col(f.name) for f in declared.fields]
    extra = [c for c in renamed.columns if c not in declared.names]
    return conform(renamed.select(*casts, *extra), name)


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, without opening any document column."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
             for name, df in tables.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


# Short name for reading every table of an export.
read_tables = read_repository
