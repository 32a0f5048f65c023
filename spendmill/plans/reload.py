"""Restate the raw table from reports that were rewritten after being loaded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.operators.joins import lookup
from spendmill.operators.pending import find_rewritten_reports
from spendmill.plans.load import (
    LoadOptions,
    LoadResult,
    ReportSource,
    list_reports,
    ingest_files,
)
from spendmill.session import scale_shuffle_partitions
from spendmill.sources.warehouse import Run, Warehouse, get_affected_partitions
from spendmill.tables import COST_ROWS, LOADED_FILES

RELOAD_JOB = "reload_rewritten_reports"


def reload_rewritten_reports(
    warehouse: Warehouse,
    reports: ReportSource,
    now: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> LoadResult:
    """Replace the rows and the ledger entry of every report that changed after it was loaded.

    Each file's rows are replaced atomically. If a file fails, the failure is logged and its
    existing rows are kept. Only the charge month partitions that contained rows from the reloaded
    files are rewritten.
    """
    with warehouse.run(RELOAD_JOB) as run:
        ledger = run.view.read(LOADED_FILES)
        rewritten_reports = find_rewritten_reports(
            list_reports(warehouse, reports), ledger
        )
        result = ingest_files(run, rewritten_reports, options, load_date=now)
        if result.counts.files_loaded:
            reloaded_files = run.appended(LOADED_FILES)
            _delete_stale_rows(
                run, reloaded_files.select(F.col("filename").alias("object_name"))
            )
            run.replace(
                LOADED_FILES, ledger.join(reloaded_files, "filename", "left_anti")
            )
    return result


def _delete_stale_rows(run: Run, object_names: DataFrame) -> None:
    stale_df = lookup(
        run.view.read(COST_ROWS), object_names, "object_name", "left_semi"
    )
    if partitions := get_affected_partitions(COST_ROWS, stale_df):
        fragments = run.view.pieces(COST_ROWS, partitions)
        existing_df = run.view.warehouse.read_pieces(COST_ROWS, fragments)
        with scale_shuffle_partitions(existing_df):
            run.rewrite(
                COST_ROWS,
                fragments,
                lookup(existing_df, object_names, "object_name", "left_anti"),
            )
