"""Streaming aggregations that maintain running totals.

None sets a watermark, because corrections can arrive weeks late and must still be counted. State
holds one row per group, never the raw charges, and each task pre-aggregates before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendmill.functions.amounts import total
from spendmill.functions.times import charge_day, hour_start
from spendmill.operators.hierarchy import build_compartment_paths
from spendmill.operators.joins import lookup
from spendmill.sources.warehouse import Warehouse
from spendmill.streaming.sinks import start_upsert_stream, start_stream, upsert
from spendmill.tables import (
    HOURLY_FAILURES,
    HOURLY_FILE_FAILURES,
    LIVE_DAILY_COST,
    UNKNOWN_COMPARTMENTS,
)


def stream_daily_cost(
    warehouse: Warehouse,
    charges_df: DataFrame,
    compartments: DataFrame,
    root_id: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `live_daily_cost`, using the compartment paths as of the start of the stream."""
    enriched_df = lookup(
        charges_df, build_compartment_paths(compartments, root_id), "compartmentid"
    )
    totals_df = (
        enriched_df.withColumn("cost_day", charge_day())
        .groupBy(*LIVE_DAILY_COST.key)
        .agg(
            F.count("*").alias("charge_rows"),
            total("effectivecost").alias("effective_cost"),
            total("billedcost").alias("billed_cost"),
        )
    )
    return start_upsert_stream(totals_df, warehouse, LIVE_DAILY_COST, every)


def stream_unknown_compartments(
    warehouse: Warehouse,
    charges_df: DataFrame,
    compartments: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Keep `unknown_compartments` current: the charged ids that the compartment table lacks."""
    known_ids_df = compartments.select(F.col("compartment_id").alias("compartmentid"))
    charges_with_id_df = charges_df.filter(F.col("compartmentid").isNotNull())
    totals_df = (
        lookup(charges_with_id_df, known_ids_df, "compartmentid", "left_anti")
        .withColumn("cost_day", charge_day())
        .groupBy(*UNKNOWN_COMPARTMENTS.key)
        .agg(
            F.max("compartmentname").alias("reported_name"),
            F.count("*").alias("charge_rows"),
            total("effectivecost").alias("effective_cost"),
            F.min("cost_day").alias("first_day"),
            F.max("cost_day").alias("last_day"),
        )
    )
    return start_upsert_stream(totals_df, warehouse, UNKNOWN_COMPARTMENTS, every)


def stream_hourly_failures(
    warehouse: Warehouse, failures: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_failures` and its per-file breakdown, `hourly_file_failures`.

    Streaming aggregations don't support exact distinct counts, so state is kept per hour and file
    and then rolled up to hourly totals.
    """
    stream_name = "stream_hourly_failures"

    def write_batch(updates_df: DataFrame, _batch_id: int) -> None:
        with warehouse.run(stream_name) as run:
            grouped_by_hour = upsert(run, HOURLY_FILE_FAILURES, updates_df).groupBy(
                "hour_start"
            )
            totals_df = grouped_by_hour.agg(
                F.sum("attempts").alias("attempts"),
                F.count("filename").alias("files"),
                F.max("last_error").alias("last_error"),
            )
            run.replace_parts(HOURLY_FAILURES, totals_df)

    file_totals_df = (
        failures.filter(F.col("error_time").isNotNull())
        .groupBy(hour_start(F.col("error_time")).alias("hour_start"), "filename")
        .agg(F.count("*").alias("attempts"), F.max("error_time").alias("last_error"))
    )
    return start_stream(file_totals_df, warehouse, stream_name, write_batch, every)
