"""One entry point for a whole mapping, whatever its layout.

``apply_migration`` checks the mapping, runs it on the tables of its layout and
returns the migrated tables with the exact per-step report; ``preview_migration``
counts what each action matches on the unchanged tables. Publishing is
separate (:func:`publish_migration`), so a run can be inspected first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from remodel.actions import DEPLOY, RELEASE, Mapping, MappingError
from remodel.plans import document_migration as dm
from remodel.plans import entity_migration as em


@dataclass
class MigrationResult:
    """The migrated tables of either layout, with report, warnings and rejects."""

    tables: dict[str, DataFrame]      # migrated tables, by name
    report: DataFrame                 # (step, tbl, rows_affected, message)
    warnings: DataFrame | None        # skipped field edits (document layout)
    rejected: DataFrame | None        # documents that cannot be rewritten (document layout)


def apply_migration(tables: dict[str, DataFrame], mapping: Mapping,
                    materialize: bool = True) -> MigrationResult:
    """Run every action of ``mapping`` on ``tables``; inputs are not modified."""
    mapping = mapping.check()
    if mapping.system_type == DEPLOY:
        run = em.run_entity_mapping(tables["entities"], tables["ci_properties"], mapping, materialize)
        spark = tables["entities"].sparkSession
        return MigrationResult({"entities": run.entities, "ci_properties": run.properties},
                               run.report_frame(spark), None, None)
    if mapping.system_type == RELEASE:
        run = dm.run_document_mapping(tables, mapping, materialize=materialize)
        return MigrationResult(run.tables(), run.report(), run.edit_warnings(), run.rejected_documents())
    raise MappingError(None, f"unknown system type {mapping.system_type!r}")


def preview_migration(tables: dict[str, DataFrame], mapping: Mapping) -> DataFrame:
    """Rows each action matches on the unchanged tables; no document is opened."""
    mapping = mapping.check()
    if mapping.system_type == DEPLOY:
        return em.preview_entity_mapping(tables["entities"], tables["ci_properties"], mapping)
    return dm.preview_document_mapping(tables["configurations"], tables["task_index"], mapping)


def publish_migration(result: MigrationResult, folder: str) -> bool:
    """Write the migrated tables and the report as a new snapshot folder.

    Nothing is written when a selected document was rejected; returns whether
    the snapshot was published.
    """
    from remodel.sources.snapshots import write_snapshot
    if result.rejected is not None and not result.rejected.isEmpty():
        return False
    write_snapshot({**result.tables, "report": result.report}, folder)
    return True
