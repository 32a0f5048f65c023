"""Streaming ingestion into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendmill.functions.fingerprints import charge_fingerprint
from spendmill.operators.listings import upsert_items
from spendmill.operators.pending import filter_report_files
from spendmill.plans.compartments import has_paths
from spendmill.plans.load import LoadOptions, load_new_reports, load_batch
from spendmill.settings import Tenancy
from spendmill.sources.tasks.repeats import is_first_in_batch
from spendmill.sources.warehouse import Warehouse
from spendmill.streaming.sinks import append_exactly_once, start_stream
from spendmill.tables import COMPARTMENTS, DISTINCT_CHARGES, REPORT_COLUMNS


def stream_reports(
    warehouse: Warehouse,
    files_df: DataFrame,
    options: LoadOptions = LoadOptions(),
    every: str | None = None,
) -> StreamingQuery:
    """Load reports of any age as they are listed, logging failed files without stopping the stream.

    `files_df` is a stream of file listing rows or the result of `watch_folder`. The ledger tracks
    loaded files, so batch loads can run concurrently with the stream and no file is loaded twice,
    even if the checkpoint is lost.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if "watched_folder" in batch_df.columns:
            for (folder,) in batch_df.take(1):
                load_new_reports(warehouse, folder, options)
        else:
            load_batch(warehouse, filter_report_files(batch_df), options)

    return start_stream(files_df, warehouse, "stream_reports", write_batch, every)


def stream_compartments(
    warehouse: Warehouse,
    listings_df: DataFrame,
    tenancy: Tenancy,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert listing pages into the compartment table as they arrive, in any order.

    Each row stores its source listing, page and position, so an older item never overwrites a
    newer one and batch replays are idempotent.
    """
    stream_name = "stream_compartments"

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with warehouse.run(stream_name) as run:
            existing_df = run.view.read(COMPARTMENTS)
            run.replace(
                COMPARTMENTS,
                upsert_items(existing_df, batch_df, tenancy, has_paths(run.view)),
            )

    return start_stream(listings_df, warehouse, stream_name, write_batch, every)


def stream_distinct_charges(
    warehouse: Warehouse, charges_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append charges to `distinct_charges`, deduplicating those with a reference number.

    Rows that have no reference number or differ in any column are all kept. Duplicates can arrive
    arbitrarily late, so the state store retains up to 32 bytes per charge indefinitely. Each task
    deduplicates locally before the shuffle, so a heavily duplicated charge doesn't cause skew.
    """
    # A unique key preserves rows without a reference number; a second branch would rescan the input.
    unique_key = F.expr("CAST(uuid() AS binary)")
    dedup_key = F.when(F.isnull("referencenumber"), unique_key).otherwise(
        charge_fingerprint()
    )
    is_first_udf = F.pandas_udf(is_first_in_batch, "boolean").asNondeterministic()
    # Pack the charge into a struct so that each step copies one field instead of 49.
    deduplicated_df = (
        charges_df.select(
            F.struct(*REPORT_COLUMNS).alias("charge"), dedup_key.alias("fingerprint")
        )
        .withColumn("is_first_here", is_first_udf("fingerprint"))
        .where("is_first_here")
        .dropDuplicates(["fingerprint"])
        .select("charge.*")
    )
    return append_exactly_once(deduplicated_df, warehouse, DISTINCT_CHARGES, every)
