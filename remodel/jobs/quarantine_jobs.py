"""Ready-to-run jobs that publish a document mapping around the documents it cannot rewrite.

Each job takes ``(spark, root)`` with ``root`` the export folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remodel.plans import mappings, quarantine
from remodel.session import new_run_dir
from remodel.sources.tables import read_table

DOCUMENT_MAPPING = 201
OLD_PLUGIN = "legacy"


def _checked(spark: SparkSession, root: str, undo: bool = False) -> quarantine.QuarantineRun:
    # the mapping is validated before any other table is opened
    mapping = mappings.load_mapping(read_table(spark, root, "mapping_files"), DOCUMENT_MAPPING).check()
    return quarantine.check_mapping({t: read_table(spark, root, t) for t in quarantine.UNITS}, mapping, undo)


def migrate_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Publish the mapping for every unit it can rewrite; count migrated, held-back and untouched rows."""
    run = _checked(spark, root)
    run.publish(new_run_dir(spark, "quarantine"))
    return run.counts()


def document_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """What the mapping does to the fields of script objects, per task type; nothing is published."""
    return _checked(spark, root).field_changes()


def plugin_removal_check(spark: SparkSession, root: str) -> DataFrame:
    """What still uses the old plugin's types once the mapping is published."""
    folder = _checked(spark, root).publish(new_run_dir(spark, "quarantine"))
    return quarantine.plugin_uses(spark, folder, OLD_PLUGIN)


def undo_migration(spark: SparkSession, root: str) -> DataFrame:
    """Publish the mapping with undo records, then restore every migrated row from them."""
    folder = _checked(spark, root, undo=True).publish(new_run_dir(spark, "quarantine"))
    return quarantine.undo_migration(spark, folder, new_run_dir(spark, "undone"))
