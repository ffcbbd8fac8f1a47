"""A small, complete repository to rehearse a document mapping on.

It holds, for each kind of value that each field of each script type takes, one
release that shows it, one release for each way in which documents cannot be
read, and everything that belongs to those releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remodel.functions import kernels as K
from remodel.session import cut_lineage, spread

# Script objects name the configuration they use by this path and its number.
SERVER_PATTERN = r"^Configuration/Custom/Configuration([0-9]+)$"


def _script_profiles(releases: DataFrame, key: str, blob: str, compressed: bool) -> DataFrame:
    """``(key, error, scripts)``: each document's first-level script objects, opened once."""
    listed = spread(releases.select(key, blob)).select(key, K.tasks_column(compressed)(F.col(blob)).alias("t"))
    first_level = F.filter("t.tasks", lambda t: t["sub_pos"].isNull() & t["has_script"])
    return cut_lineage(listed.select(key, F.col("t.error").alias("error"), F.transform(
        first_level, lambda t: F.struct(t["script_type"].alias("type"), t["server"].alias("server"),
                                        t["fields"].alias("fields"))).alias("scripts")))


def _examples(profiles: DataFrame, key: str) -> DataFrame:
    """The smallest key for each (type, field, kind) and for each reason why a document cannot be read."""
    fields = profiles.select(key, F.inline("scripts")).filter(F.col("type").isNotNull()).select(
        key, "type", F.inline("fields"))
    shown = fields.groupBy("type", "field", "kind").agg(F.min(key).alias(key))
    broken = profiles.filter(F.col("error").isNotNull()).groupBy("error").agg(F.min(key).alias(key))
    return cut_lineage(shown.select(key).union(broken.select(key)).distinct())


def extract_examples(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of the six document-layout tables that make up the small repository, unchanged.

    Of the releases that show the same thing the one with the smallest key is
    taken, so extracting from the result gives the result again.
    """
    servers, out = [], {}
    for releases, key, blob, compressed, belonging in (
            ("release_docs", "ci_uid", "content", True, {"task_backups": "ci_uid", "task_index": "release_uid"}),
            ("archive_releases", "releaseid", "releasejson", False, {"archive_task_index": "releaseid"})):
        profiles = _script_profiles(tables[releases], key, blob, compressed)
        chosen = _examples(profiles, key)
        named = profiles.join(chosen, key, "left_semi").select(F.inline("scripts"))
        servers.append(named.select(F.regexp_extract("server", SERVER_PATTERN, 1).try_cast("bigint").alias("ci_uid")))
        for table, column in {releases: key, **belonging}.items():
            rows = tables[table]
            out[table] = rows.join(chosen.withColumnRenamed(key, column), column, "left_semi").select(*rows.columns)
    configurations = tables["configurations"]
    used = servers[0].union(servers[1]).filter(F.col("ci_uid").isNotNull()).distinct()
    out["configurations"] = configurations.join(used, "ci_uid", "left_semi").select(*configurations.columns)
    return out
