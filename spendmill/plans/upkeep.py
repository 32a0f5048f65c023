"""Warehouse maintenance: compact small files and find unused folders."""

from collections import Counter
from datetime import timedelta

from spendmill.session import scale_shuffle_partitions
from spendmill.settings import utc_now
from spendmill.sources.warehouse import PARTITION_COLUMN, Warehouse
from spendmill.tables import (
    COST_ROWS,
    LOAD_FAILURES,
    LOADED_FILES,
    MERGED_FILES,
    STORED_TABLES,
    Table,
)

# A run that is still open after this long is assumed to have been killed.
MAX_RUN_DURATION = timedelta(days=7)


def compact_raw_cost(warehouse: Warehouse) -> None:
    """Compact the fragments in each charge month partition without changing any rows.

    Partitions with a single fragment are not read. Adopted files are repartitioned by month. Loads
    can run concurrently, and an interrupted compaction leaves the existing fragments in place.
    """
    _compact(warehouse, "compact_raw_cost", COST_ROWS)


def compact_logs(warehouse: Warehouse) -> None:
    """Compact the log tables, to which every run appends a small file."""
    _compact(warehouse, "compact_logs", LOADED_FILES, LOAD_FAILURES, MERGED_FILES)


def find_unused_folders(warehouse: Warehouse) -> list[str]:
    """Return unreferenced folders: superseded snapshots and orphaned output from failed runs.

    Excludes folders that back a published view or belong to a run that may still publish. Deletion
    is left to the operator, since existing readers may still be using an old snapshot.
    """
    cutoff = utc_now() - MAX_RUN_DURATION
    candidate_folders = [
        folder
        for table in STORED_TABLES
        for folder, run_id in warehouse.written_folders(table).items()
        if not warehouse.log.is_open(run_id, cutoff)
    ]
    view = warehouse.view()
    warehouse.repoint_views()
    in_use = {
        fragment.folder for table in STORED_TABLES for fragment in view.pieces(table)
    }

    unused = []
    for folder in candidate_folders:
        names = (
            name
            for name in warehouse.folder.names(folder)
            if name.startswith(f"{PARTITION_COLUMN}=")
        )
        partition_folders = {f"{folder}/{name}" for name in names}
        unused += (
            sorted(partition_folders - in_use)
            if partition_folders & in_use
            else [folder]
        )
    return [f"{warehouse.root}/{folder}" for folder in unused]


def _compact(warehouse: Warehouse, job_name: str, *tables: Table) -> None:
    with warehouse.run(job_name) as run:
        for table in tables:
            fragments = run.view.pieces(table)
            fragment_counts = Counter(fragment.part for fragment in fragments)
            # Adopted files can contain rows from any partition.
            to_compact = [
                f
                for f in fragments
                if None in fragment_counts or fragment_counts[f.part] > 1
            ]
            if to_compact:
                with scale_shuffle_partitions(warehouse.read_pieces(table, to_compact)):
                    run.compact(table, to_compact)
