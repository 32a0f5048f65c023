"""Shared helpers for starting and resuming streams and writing micro-batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendmill.operators.joins import null_safe_join
from spendmill.session import tuned
from spendmill.sources.scratch import materialize, short_lived_scratch
from spendmill.sources.warehouse import Run, Warehouse
from spendmill.tables import Table


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a stream, or resume it from the warehouse checkpoint for `stream_name`.

    `trigger_interval` is a processing-time interval such as "5 minutes". Without one, the stream
    processes all available input and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with tuned(stream_df.sparkSession):
        return writer.start(checkpointLocation=warehouse.checkpoint_path(stream_name))


def append_exactly_once(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Append a stream to a table exactly once. The stream must be the table's only writer.

    Spark replays a batch if the query stops between committing and checkpointing it. Each run
    records its batch id, so a replay goes to a no-op sink and only updates the streaming state.
    """
    stream_name = f"stream_{table.name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.view().notes(table).get("batch_id") == batch_id:
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.run(stream_name) as run:
            run.append(table, batch_df)
            run.record.notes = {"batch_id": batch_id}

    return start_stream(
        stream_df, warehouse, stream_name, write_batch, trigger_interval
    )


def start_upsert_stream(
    totals_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate, grouped by the table's key, into the table."""
    stream_name = f"stream_{table.name}"

    def write_batch(updates_df: DataFrame, _batch_id: int) -> None:
        with warehouse.run(stream_name) as run:
            upsert(run, table, updates_df)

    return start_stream(
        totals_df, warehouse, stream_name, write_batch, trigger_interval
    )


def upsert(run: Run, table: Table, updates_df: DataFrame) -> DataFrame:
    """Upsert rows by the table's key and return the contents of the rewritten partitions.

    The updates are full totals rather than increments, so batch replays are idempotent.
    """
    updates_df = materialize(updates_df, "changed")
    existing_df = run.view.read_around(table, updates_df)
    unchanged_df = null_safe_join(
        existing_df, updates_df.select(*table.key), table.key, "left_anti"
    )
    return run.replace_parts(table, unchanged_df.unionByName(updates_df))
