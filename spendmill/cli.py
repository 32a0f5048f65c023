"""The command line: one command per job, for an operator or an orchestrator to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendmill.plans import cycle, daily, deploy, load, upkeep
from spendmill.plans.compartments import (
    catch_up_compartments,
    get_last_applied_time,
    refresh_compartments,
)
from spendmill.plans.reload import reload_rewritten_reports
from spendmill.queries import discover_queries
from spendmill.session import (
    build_session,
    scale_shuffle_partitions,
    scale_state_partitions,
)
from spendmill.settings import BACKFILL_DAYS, HOURLY_LOOKBACK_DAYS, SCHEDULE, Tenancy
from spendmill.sources import catalog
from spendmill.sources.folders import full_path
from spendmill.sources.folders import Folder
from spendmill.sources.locations import Deployment, Inputs, open_location
from spendmill.sources.parquet import scan, scan_stream
from spendmill.sources.warehouse import Warehouse
from spendmill.streaming import ingest, monitors
from spendmill.tables import (
    ADOPTABLE_TABLES,
    COMPARTMENT_LISTINGS,
    COMPARTMENTS,
    COST_ROWS,
    DAILY_COST,
    LOAD_FAILURES,
    REPORT_FILES,
    Table,
)

Arguments = argparse.Namespace

_WATCHED_TABLES = [
    "live_daily_cost",
    "unknown_compartments",
    "distinct_charges",
    "hourly_failures",
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given session, or in one of its own that is stopped afterwards."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendmill").setLevel(logging.INFO)
    with nullcontext(spark) if spark else build_session() as session:
        arguments.command(session, arguments)


def _init(spark: SparkSession, given: Arguments) -> None:
    """Set up a deployment, optionally on top of existing tables."""
    in_full = partial(full_path, spark.sparkContext)
    inputs = Inputs(
        in_full(given.reports), in_full(given.listings), given.listing_format
    )
    Deployment.create(spark, given.path, Tenancy(given.root_id, given.region), inputs)
    if given.adopt:
        Warehouse.adopt(
            spark, given.path, {table: [in_full(path)] for table, path in given.adopt}
        )


def _deploy(spark: SparkSession, given: Arguments) -> None:
    """Empty all tables, then fill them from the last 90 days of reports."""
    site = Deployment(spark, given.path)
    inputs = site.inputs.report_folder, site.latest_listings()
    try:
        deploy.deploy(
            site.warehouse,
            *inputs,
            site.tenancy,
            given.now,
            allowed_percent=given.allowed_percent,
        )
    except deploy.GateFailedError as error:
        raise SystemExit(str(error)) from error


def _cycle(spark: SparkSession, given: Arguments) -> None:
    """Run those of the recurring jobs that are enabled."""
    site = Deployment(spark, given.path)
    inputs = site.inputs.report_folder, site.latest_listings()
    options = {
        "min_items": given.min_items,
        "strict": given.strict,
        "merge": given.merge,
    }
    cycle.run_cycle(
        site.warehouse, *inputs, site.tenancy, given.now, given.only, **options
    )


def _switch(spark: SparkSession, given: Arguments) -> None:
    """Enable or disable recurring jobs."""
    cycle.switch_jobs(
        Deployment(spark, given.path).warehouse, given.jobs, given.state == "on"
    )


def _load(spark: SparkSession, given: Arguments) -> None:
    """Load the new reports."""
    site = Deployment(spark, given.path)
    reports = site.inputs.report_folder
    result = load.load_reports(site.warehouse, reports, given.days_back, given.now)
    print("loaded {} files, {} failed; added {} rows".format(*result.counts))


def _retry(spark: SparkSession, given: Arguments) -> None:
    """Load again the reports that have only ever failed."""
    site = Deployment(spark, given.path)
    reports = site.inputs.report_folder
    _output_result(
        load.retry_failed_files(site.warehouse, reports, given.days_back, given.now),
        given,
    )


def _reload(spark: SparkSession, given: Arguments) -> None:
    """Replace the rows of reports that were rewritten after their load."""
    site = Deployment(spark, given.path)
    result = reload_rewritten_reports(site.warehouse, site.inputs.report_folder)
    print("reloaded {} files, {} failed; they now have {} rows".format(*result.counts))


def _quarantine(spark: SparkSession, given: Arguments) -> None:
    """Collect the rejected records of all reports in the quarantine table."""
    site = Deployment(spark, given.path)
    records = load.quarantine_rejects(site.warehouse, site.inputs.report_folder)
    _output_result(records.select("object_name", "record_no", "reason"), given)


def _refresh_compartments(spark: SparkSession, given: Arguments) -> None:
    """Apply the latest listing to the compartment table."""
    site = Deployment(spark, given.path)
    job = catch_up_compartments if given.catch_up else refresh_compartments
    applied = get_last_applied_time(site.warehouse, site.tenancy) or datetime.min
    listings = site.latest_listings(after=applied if given.catch_up else None)
    job(site.warehouse, listings, site.tenancy, min_items=given.min_items)


def _refresh_daily_cost(spark: SparkSession, given: Arguments) -> None:
    """Publish a new daily snapshot."""
    site = Deployment(spark, given.path)
    refresh = daily.merge_daily_cost if given.merge else daily.rebuild_daily_cost
    refresh(site.warehouse, site.tenancy.root_id, strict=given.strict)
    if given.view:
        _publish(spark, given)


def _publish(spark: SparkSession, given: Arguments) -> None:
    """Give the daily snapshot a name in the metastore, which every refresh keeps current."""
    Deployment(spark, given.path).warehouse.publish_view(DAILY_COST, given.view)


def _stream(spark: SparkSession, given: Arguments) -> None:
    """Take in reports or listing pages as they arrive."""
    site = Deployment(spark, given.path)
    if given.input == "reports":
        stream = ingest.stream_reports(
            site.warehouse, site.stream(REPORT_FILES), every=given.every
        )
    else:
        pages = site.stream(COMPARTMENT_LISTINGS)
        stream = ingest.stream_compartments(
            site.warehouse, pages, site.tenancy, given.every
        )
    stream.awaitTermination()


def _watch(spark: SparkSession, given: Arguments) -> None:
    """Keep a table current from charges or failures that arrive as Parquet files."""
    site = Deployment(spark, given.path)
    tree = site.read(COMPARTMENTS)
    start, source, *settings = {
        "live_daily_cost": (
            monitors.stream_daily_cost,
            COST_ROWS,
            tree,
            site.tenancy.root_id,
        ),
        "unknown_compartments": (monitors.stream_unknown_compartments, COST_ROWS, tree),
        "distinct_charges": (ingest.stream_distinct_charges, COST_ROWS),
        "hourly_failures": (monitors.stream_hourly_failures, LOAD_FAILURES),
    }[given.table]
    rows = scan_stream(spark, source, given.source)
    # The other streams keep one row per group, however many charges there are.
    keeps_every_row = start is ingest.stream_distinct_charges
    has_backlog = keeps_every_row and Folder(spark.sparkContext, given.source).exists()
    with (
        scale_state_partitions(scan(spark, source, [given.source]))
        if has_backlog
        else nullcontext()
    ):
        stream = start(site.warehouse, rows, *settings, every=given.every)
    stream.awaitTermination()


def _query(spark: SparkSession, given: Arguments) -> None:
    """Run a named query on a deployment or an extract."""
    data = open_location(spark, given.path)
    has_raw_cost = isinstance(data, Deployment) or data.holds(COST_ROWS)
    with (
        scale_shuffle_partitions(data.read(COST_ROWS))
        if has_raw_cost
        else nullcontext()
    ):
        _output_result(discover_queries()[given.name](spark, given.path), given)


def _sql(spark: SparkSession, given: Arguments) -> None:
    """Run Spark SQL on the tables of a deployment."""
    deployment = Deployment(spark, given.path)
    catalog.create_session_views(deployment)
    with scale_shuffle_partitions(deployment.read(COST_ROWS)):
        _output_result(spark.sql(given.statement), given)


def _upkeep(spark: SparkSession, given: Arguments) -> None:
    """Compact the raw table and the file logs, and print the folders no longer in use."""
    warehouse = Deployment(spark, given.path).warehouse
    upkeep.compact_raw_cost(warehouse)
    upkeep.compact_logs(warehouse)
    for folder in upkeep.find_unused_folders(warehouse):
        print(folder)


def _output_result(rows: DataFrame, given: Arguments) -> None:
    if given.output:
        rows.write.save(given.output, given.format, header=True, escape='"')
    else:
        rows.show(given.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendmill", description="Cloud cost reports on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    clock = argparse.ArgumentParser(add_help=False)
    clock.add_argument(
        "--now", type=_utc_time, help="look back from this time instead of now"
    )
    trigger = argparse.ArgumentParser(add_help=False)
    trigger.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )
    guard = argparse.ArgumentParser(add_help=False)
    guard.add_argument(
        "--min-items", type=int, default=0, help="refuse a smaller listing"
    )
    method = argparse.ArgumentParser(add_help=False)
    method.add_argument(
        "--merge", action="store_true", help="add only what is new to the snapshot"
    )
    method.add_argument(
        "--strict", action="store_true", help="refuse periods that are no date"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--rows", type=int, default=50, help="how many rows to print")
    output.add_argument(
        "--output", help="write all rows to this new folder instead of printing"
    )
    output.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        summary = _get_doc_summary(command)
        added = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        added.formatter_class = argparse.RawDescriptionHelpFormatter
        added.add_argument("path", help="the root folder of the tables")
        added.set_defaults(command=command)
        return added

    init = add(_init)
    init.add_argument(
        "--reports", required=True, help="the folder in which reports arrive"
    )
    init.add_argument(
        "--listings", required=True, help="the folder in which listings land"
    )
    init.add_argument(
        "--listing-format", choices=["parquet", "json"], default="parquet"
    )
    init.add_argument("--root-id", required=True, help="the id of the root compartment")
    init.add_argument("--region", required=True, help="the tenancy's home region")
    init.add_argument("--adopt", type=_adoption, nargs="+", metavar="TABLE=PATH")

    add(_deploy, clock).add_argument(
        "--allowed-percent",
        type=float,
        help="stop after a phase with a greater share of faults",
    )
    jobs = add(_cycle, clock, guard, method)
    jobs.add_argument("--only", nargs="+", choices=SCHEDULE, default=list(SCHEDULE))
    switch = add(_switch)
    switch.add_argument("state", choices=["on", "off"])
    switch.add_argument("jobs", nargs="+", choices=SCHEDULE)

    add(_load, clock).add_argument(
        "--days-back", type=float, default=HOURLY_LOOKBACK_DAYS
    )
    add(_retry, clock, output).add_argument(
        "--days-back", type=float, default=BACKFILL_DAYS
    )
    add(_reload)
    add(_quarantine, output)

    refresh = add(_refresh_compartments, guard)
    refresh.add_argument(
        "--catch-up", action="store_true", help="apply all waiting listings"
    )

    add(_refresh_daily_cost, method).add_argument(
        "--view", help="also publish it by this name"
    )
    add(_publish).add_argument("view", help="the name, such as finops.daily_cost")

    add(_stream, trigger).add_argument("input", choices=["reports", "listings"])
    watch = add(_watch, trigger)
    watch.add_argument("table", choices=_WATCHED_TABLES)
    watch.add_argument("source", help="the folder in which the rows arrive")

    queries = discover_queries()
    query = add(_query, output)
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    query.epilog = "\n".join(
        f"{name:31} {_get_doc_summary(run)}" for name, run in queries.items()
    )
    add(_sql, output).add_argument("statement")
    add(_upkeep)
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _adoption(text: str) -> tuple[Table, str]:
    name, _, path = text.partition("=")
    tables = {table.name: table for table in ADOPTABLE_TABLES}
    if name not in tables or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(tables)}"
        )
    return tables[name], path
