"""List and restore warehouse versions, and find folders that are no longer referenced."""

from __future__ import annotations

from shelfmark.plans.publishing import find_resolving_snapshot, find_interrupted_loads
from shelfmark.schema import KEYED_PROPERTY, LANDED_FILES, LOAD_LOG, PRICES
from shelfmark.storage.paths import Location
from shelfmark.storage.warehouse import Snapshot, Warehouse, retry_on_conflict


def history(warehouse: Warehouse) -> list[Snapshot]:
    """Return all published snapshots, oldest first."""
    return [warehouse.snapshot(int(name)) for name in warehouse.versions.names()]


@retry_on_conflict
def restore(warehouse: Warehouse, version: int) -> Snapshot:
    """Restore the prices, load log and record of streamed files from an earlier version as a new commit."""
    if not 1 <= version <= warehouse.newest_version():
        raise ValueError(f"{warehouse.root} has no version {version}")
    target_snapshot = warehouse.snapshot(version)
    with warehouse.draft("restore") as draft:
        for table in (PRICES, LOAD_LOG, LANDED_FILES):
            for path in warehouse.paths_of(target_snapshot.folders(table)):
                if not Location(warehouse.spark, path).exists():
                    raise FileNotFoundError(
                        f"version {version} needs {path}, which has been expired"
                    )
            draft.swap(table, target_snapshot.folders(table))
        draft.notes[KEYED_PROPERTY] = target_snapshot.notes.get(KEYED_PROPERTY, True)
        return draft.commit()


def unused_folders(warehouse: Warehouse, keep_versions: int = 1) -> list[str]:
    """List paths the latest ``keep_versions`` versions do not need: superseded data and orphans from killed runs.

    Jobs never delete another run's output, so the operator must expire these paths. Call this only when no job is
    running: the folder of a run that has not yet published is indistinguishable from that of a killed run.
    """
    if keep_versions < 1:
        raise ValueError("the newest version has to be kept")
    snapshots = history(warehouse)
    referenced_folders = set().union(
        *(snapshot.all_folders() for snapshot in snapshots)
    )
    retained_folders = set().union(
        *(snapshot.all_folders() for snapshot in snapshots[-keep_versions:])
    )
    interrupted_loads = list(find_interrupted_loads(warehouse))
    published_runs = {snapshot.run for snapshot in snapshots} | {
        folder.split("/")[1] for folder in referenced_folders
    }
    resumable_runs = {
        load.run
        for load in interrupted_loads
        if not find_resolving_snapshot(load, warehouse.snapshot())
    }
    orphaned_runs = set(warehouse.runs.names()) - published_runs - resumable_runs
    recovered_folders = (
        folders
        for load in interrupted_loads
        if load.run in published_runs
        for folders in load.prices.values()
    )
    superseded_paths = [
        warehouse.root / folder
        for folder in referenced_folders.union(*recovered_folders) - retained_folders
    ]
    return sorted(
        map(str, [*superseded_paths, *(warehouse.runs / run for run in orphaned_runs)])
    )
