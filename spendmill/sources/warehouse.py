"""Parquet tables with atomic multi-table commits. Changes become visible only when a run succeeds.

Spark can't commit two Parquet writes atomically, but a file's rows and its ledger entry must be
committed together. Each run therefore writes to its own folders,
`<table>/<run id>.<write>/part=<partition>`, and commits by creating `versions/<next number>.json`,
a manifest of every table's folders. Only one run can create that file; a concurrent run checks for
conflicts and retries. A failed or killed run needs no rollback, and no data is ever overwritten or
deleted.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext, suppress
from functools import reduce
from itertools import batched
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.functions.times import charge_day
from spendmill.session import splits_of, tuned
from spendmill.sources.folders import Folder
from spendmill.sources.parquet import conform_to_schema, create_view, scan
from spendmill.sources.run_log import FAILED, RESET, SUCCESS, RunLog, RunRecord
from spendmill.sources.scratch import new_scratch_path, short_lived_scratch
from spendmill.tables import JOB_RUNS, REFRESH_RUNS, STORED_TABLES, TEXT, Table

# Validation callback for rows that are written but not yet committed. Raising aborts the commit.
Audit = Callable[[DataFrame], None]

# Tables with `dated_by` are partitioned by month, e.g. 2025-06; all others use DEFAULT_PARTITION.
PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "rows"
_REMAINDER = "remainder"

_WRITE_NAME_RE = re.compile(r"(\d+)\.\d+")
_VERSION_PATH_TEMPLATE = "versions/{:012d}.json"
_ADOPTED_FILE = "adopted.json"

# Wide tables are sorted in Parquet splits of this size, which expand about 16x when decoded.
_SPLIT_BYTES = 16 * 2**20
_SPLITS_PER_COMPACTED_FILE = 8
# Each month is a separate scan, so this bounds the size of the query plan.
_MONTHS_PER_WRITE = 48


class ConcurrentRunError(RuntimeError):
    """Another run changed a table while this run was working on it."""


class Segment(NamedTuple):
    """A data folder of a table, relative to the warehouse root.

    Adopted segments are stored externally and have no single partition, so their `part` is None.
    """

    folder: str
    part: str | None = None
    version: int = 0


class _TableState(NamedTuple):
    pieces: Sequence[Segment] = ()
    version: int = 0
    rewritten: int = 0
    notes: Mapping | None = None
    view_names: Sequence[str] = ()


class Warehouse:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark.sparkContext, root)
        self.root = self.folder.path
        adopted = (
            self.folder.read_json(_ADOPTED_FILE)
            if self.folder.exists(_ADOPTED_FILE)
            else {}
        )
        self.log = RunLog(spark, f"{self.root}/runs", adopted.get("last_run_id", 0))
        states = {
            name: _TableState([Segment(path) for path in paths])
            for name, paths in adopted.get("paths", {}).items()
        }
        self._latest = View(self, 0, 0, states)

    @classmethod
    def adopt(
        cls, spark: SparkSession, root: str, table_paths: Mapping[Table, Sequence[str]]
    ) -> Self:
        """Create a warehouse over existing Parquet tables without copying or modifying them."""
        max_run_ids = [
            scan(spark, table, paths).agg(F.max(*table.key)).first()[0] or 0
            for table, paths in table_paths.items()
            if table in (REFRESH_RUNS, JOB_RUNS)
        ]
        adopted = {
            "paths": {table.name: list(paths) for table, paths in table_paths.items()},
            "last_run_id": max([0, *max_run_ids]),
        }
        Folder(spark.sparkContext, root).publish_json(_ADOPTED_FILE, adopted)
        return cls(spark, root)

    def view(self) -> "View":
        """Return the latest snapshot of all tables, without any directory listing."""
        latest = self._latest
        if (
            version := self.folder.last_number(_VERSION_PATH_TEMPLATE, latest.number)
        ) > latest.number:
            manifest = self.folder.read_json(_VERSION_PATH_TEMPLATE.format(version))
            states = {
                name: _TableState(
                    **state | {"pieces": [Segment(*entry) for entry in state["pieces"]]}
                )
                for name, state in manifest["tables"].items()
            }
            latest = self._latest = View(self, version, manifest["last_reset"], states)
        return latest

    def read(self, table: Table) -> DataFrame:
        return self.view().read(table)

    def read_pieces(self, table: Table, segments: Iterable[Segment]) -> DataFrame:
        return scan(self.spark, table, list(map(self.path_of, segments)))

    def path_of(self, segment: Segment) -> str:
        return f"{self.root}/{segment.folder}" if segment.part else segment.folder

    def runs(self) -> DataFrame:
        """Return one row per run since the last reset."""
        return self.log.read().filter(F.col("run_id") > self.view().last_reset)

    @contextmanager
    def run(self, job_name: str) -> Iterator["Run"]:
        """Open a logged run. Commit its writes on success; otherwise log the error and re-raise."""
        record = self.log.open(job_name)
        try:
            run = Run(self, record)
            with tuned(self.spark):
                yield run
            if run.tables:
                self._publish(run.applied_to)
        except Exception as error:
            self.log.close(record, FAILED, error)
            raise
        self.log.close(record, SUCCESS)
        self.repoint_views(run.tables)

    def reset(self) -> None:
        """Logically truncate all tables. Their files are retained but never read again."""

        def truncate_tables(current: View) -> dict[Table, _TableState]:
            return {
                t: _TableState(view_names=current.state(t).view_names)
                for t in STORED_TABLES
            }

        record = self.log.open("reset")
        self._publish(truncate_tables, reset_by=record.run_id)
        self.log.close(record, RESET)
        self.repoint_views()

    def publish_view(self, table: Table, view_name: str) -> None:
        """Register a catalog view for a table. Later runs that change the table refresh it."""

        def add_view_name(current: View) -> dict[Table, _TableState]:
            state = current.state(table)
            return {
                table: state._replace(view_names=sorted({*state.view_names, view_name}))
            }

        self._create_view(self.view(), table, view_name)
        self._publish(add_view_name)
        self.repoint_views([table])

    def repoint_views(self, tables: Collection[Table] = STORED_TABLES) -> None:
        """Point catalog views at the tables' current folders, retrying after concurrent commits."""
        synced_version = None
        while tables and (current := self.view()).number != synced_version:
            for table in tables:
                for view_name in current.state(table).view_names:
                    self._create_view(current, table, view_name)
            synced_version = current.number

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. A reset changes it, so the stream starts over."""
        return f"{self.root}/checkpoints/{stream_name}/{self.view().last_reset}"

    def written_folders(self, table: Table) -> dict[str, int]:
        """Map every folder written for the table, committed or not, to its run id."""
        matches = filter(
            None, map(_WRITE_NAME_RE.fullmatch, self.folder.names(table.name))
        )
        return {f"{table.name}/{match[0]}": int(match[1]) for match in matches}

    def _publish(
        self,
        get_updates: Callable[["View"], Mapping[Table, _TableState]],
        reset_by: int = 0,
    ) -> None:
        while True:
            current = self.view()
            states = current.states | {
                table.name: state for table, state in get_updates(current).items()
            }
            manifest = {
                "last_reset": reset_by or current.last_reset,
                "tables": {name: state._asdict() for name, state in states.items()},
            }
            with suppress(FileExistsError):
                return self.folder.publish_json(
                    _VERSION_PATH_TEMPLATE.format(current.number + 1), manifest
                )

    def _create_view(self, snapshot: "View", table: Table, view_name: str) -> None:
        segments = snapshot.pieces(table)
        if not all(segment.part for segment in segments):
            raise ValueError(f"{table.name} still has adopted files: compact it first")
        folders = [segment.folder for segment in segments]
        create_view(self.spark, view_name, table, self.folder.qualified(), folders)


class View(NamedTuple):
    """A snapshot of all warehouse tables at version `number`, isolated from later commits."""

    warehouse: Warehouse
    number: int
    last_reset: int
    states: dict[str, _TableState]

    def state(self, table: Table) -> _TableState:
        return self.states.get(table.name, _TableState())

    def pieces(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[Segment]:
        """Return the table's segments, or only those that may hold rows of the given partitions."""
        segments = self.state(table).pieces
        return [
            segment
            for segment in segments
            if partitions is None or segment.part in (None, *partitions)
        ]

    def paths(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's data folder paths, for use with any Parquet reader."""
        return list(map(self.warehouse.path_of, self.pieces(table, partitions)))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruning the scan to the given partitions."""
        segments = self.pieces(table, partitions)
        df = self.warehouse.read_pieces(table, segments)
        is_fully_pruned = partitions is None or all(
            segment.part for segment in segments
        )
        return (
            df
            if is_fully_pruned
            else df.filter(partition_expr(table).isin(*partitions))
        )

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the table partitions that the rows of `df` map to."""
        should_prune = table.dated_by and self.version(table)
        return self.read(
            table, get_affected_partitions(table, df) if should_prune else None
        )

    def appended(self, table: Table, after_version: int = 0) -> DataFrame:
        """Read rows appended since `after_version`, which must not be older than `rewritten`."""
        new_segments = (
            segment for segment in self.pieces(table) if segment.version > after_version
        )
        return self.warehouse.read_pieces(table, new_segments)

    def version(self, table: Table) -> int:
        """Return the last version that changed the table's rows, or 0 if none has."""
        return self.state(table).version

    def rewritten(self, table: Table) -> int:
        """Return the version since which the table has been append-only."""
        return self.state(table).rewritten

    def notes(self, table: Table) -> Mapping:
        """Return the metadata recorded by the last run that changed the table's rows."""
        return self.state(table).notes or {}


class Run:
    """A transaction that reads from `view`, the snapshot taken when it started.

    Writes return their rows read back from storage, so they can be validated before the commit.
    Concurrency control is optimistic: if another run has changed one of the same tables by commit
    time, this run fails unless its `still_valid` callback accepts the newer snapshot.
    """

    def __init__(self, warehouse: Warehouse, record: RunRecord):
        self.id = record.run_id
        self.record = record
        self.view = warehouse.view()
        self.still_valid: Callable[[View], bool] = lambda _snapshot: False
        self.added: dict[Table, list[Segment]] = {}
        self._warehouse = warehouse
        self._removed: dict[Table, set[Segment]] = {}
        self._compacted: set[Table] = set()
        self._writes = 0

    @property
    def tables(self) -> list[Table]:
        """The tables that this run changes."""
        return [
            table for table in self.added if self.added[table] or table in self._removed
        ]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        return self._warehouse.read_pieces(table, self._write(table, df))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        return self.rewrite(table, self.view.pieces(table), df)

    def replace_parts(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        new_segments = self._write(table, df)
        self._remove(
            table, self.view.pieces(table, [segment.part for segment in new_segments])
        )
        return self._warehouse.read_pieces(table, new_segments)

    def rewrite(
        self, table: Table, segments: Collection[Segment], df: DataFrame
    ) -> DataFrame:
        """Replace the given segments of the table with the rows of `df`."""
        self._remove(table, segments)
        return self.append(table, df)

    def compact(self, table: Table, segments: Collection[Segment]) -> None:
        """Compact the given segments into fewer files. Concurrent appends are allowed."""
        if table.wide:
            self._compact_months(table, segments)
        else:
            df = self._warehouse.read_pieces(table, segments)
            self.rewrite(
                table, segments, df if table.dated_by else df.hint("rebalance")
            )
        self._compacted.add(table)

    def append_with_remainder(
        self, table: Table, df: DataFrame, condition: Column
    ) -> DataFrame:
        """Append the rows matching `condition`, without a shuffle, and return the rest.

        Both sets are written in a single pass, so an expensive input is computed only once.
        """
        partition = F.when(condition, partition_expr(table)).otherwise(_REMAINDER)
        new_segments = self._store(table, df.withColumn(PARTITION_COLUMN, partition))
        self.added[table] += [
            segment for segment in new_segments if segment.part != _REMAINDER
        ]
        remainder_paths = [
            self._warehouse.path_of(s) for s in new_segments if s.part == _REMAINDER
        ]
        return self._warehouse.spark.read.schema(df.schema).parquet(*remainder_paths)

    def appended(self, table: Table) -> DataFrame:
        """Return the rows that this run has written to the table."""
        return self._warehouse.read_pieces(table, self.added.get(table, []))

    def withdraw(self, table: Table) -> DataFrame:
        """Exclude this run's writes to the table from the commit and return their rows."""
        return self._warehouse.read_pieces(table, self.added.pop(table))

    def applied_to(self, current: View) -> dict[Table, _TableState]:
        """Return the table states to commit on top of `current`, raising on a write conflict."""
        changed_tables = [
            t.name for t in self.tables if current.version(t) != self.view.version(t)
        ]
        rewrite_conflicts = [
            t.name
            for t, segments in self._removed.items()
            if segments - set(current.pieces(t))
        ]
        if current.last_reset != self.view.last_reset:
            raise ConcurrentRunError(f"the tables were reset during run {self.id}")
        if rewrite_conflicts or (
            changed_tables and not self._compacted and not self.still_valid(current)
        ):
            names = ", ".join(rewrite_conflicts or changed_tables)
            raise ConcurrentRunError(
                f"another run changed {names} during run {self.id}"
            )
        return {table: self._next_state(table, current) for table in self.tables}

    def _next_state(self, table: Table, current: View) -> _TableState:
        state, removed = current.state(table), self._removed.get(table, set())
        if table in self._compacted:
            version = max(segment.version for segment in removed)
        else:
            version = current.number + 1
            state = state._replace(version=version, notes=self.record.notes)
        segments = [segment for segment in state.pieces if segment not in removed]
        segments += [segment._replace(version=version) for segment in self.added[table]]
        last_rewrite_version = max(state.rewritten, version if removed else 0)
        return state._replace(pieces=segments, rewritten=last_rewrite_version)

    def _remove(self, table: Table, segments: Iterable[Segment]) -> None:
        self._removed.setdefault(table, set()).update(segments)

    def _compact_months(self, table: Table, segments: Collection[Segment]) -> None:
        adopted = [segment for segment in segments if not segment.part]
        adopted_df = self._warehouse.read_pieces(table, adopted)
        with (
            _stage_by_month(table, adopted_df) if adopted else nullcontext({})
        ) as paths_by_month:
            for segment in segments:
                if segment.part:
                    paths_by_month.setdefault(segment.part, []).append(
                        self._warehouse.path_of(segment)
                    )
            self._merge(table, paths_by_month, _SPLITS_PER_COMPACTED_FILE)
        self._remove(table, segments)

    def _merge(
        self,
        table: Table,
        paths_by_month: Mapping[str, Sequence[str]],
        splits_per_file: int,
    ) -> list[Segment]:
        """Coalesce each month's files. Every task reads a single month, so no shuffle is needed."""
        spark = self._warehouse.spark

        def coalesce_month(month: str) -> DataFrame:
            df = scan(spark, table, paths_by_month[month])
            num_files = ceil(df.select().rdd.getNumPartitions() / splits_per_file)
            # Sort before coalescing so that each task holds only one split at a time.
            df = df.sortWithinPartitions(table.dated_by).coalesce(num_files)
            return df.withColumn(PARTITION_COLUMN, F.lit(month))

        new_segments = []
        with splits_of(spark, _SPLIT_BYTES):
            for months in batched(sorted(paths_by_month), _MONTHS_PER_WRITE):
                new_segments += self._store(
                    table, reduce(DataFrame.union, map(coalesce_month, months))
                )
        self.added.setdefault(table, []).extend(new_segments)
        return new_segments

    def _write(self, table: Table, df: DataFrame) -> list[Segment]:
        if table.wide:
            with _stage_by_month(table, conform_to_schema(df, table)) as paths_by_month:
                return self._merge(table, paths_by_month, splits_per_file=1)
        df = conform_to_schema(df, table).withColumn(
            PARTITION_COLUMN, partition_expr(table)
        )
        if table.dated_by:
            # Give each task few months and split large ones, so file count scales with data volume.
            df = df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
                PARTITION_COLUMN, table.dated_by
            )
        new_segments = self._store(table, df)
        self.added[table] += new_segments
        return new_segments

    def _store(self, table: Table, df: DataFrame) -> list[Segment]:
        self.added.setdefault(table, [])
        self._writes += 1
        folder = f"{table.name}/{self.id:012d}.{self._writes}"
        partitions = _write_partitions(table, df, self._warehouse.folder, folder)
        return [
            Segment(f"{folder}/{PARTITION_COLUMN}={partition}", partition)
            for partition in partitions
        ]


def partition_expr(table: Table) -> Column:
    """Return an expression for a row's partition value in the table."""
    if not (date_column := table.dated_by):
        return F.lit(DEFAULT_PARTITION)
    date_expr = (
        charge_day(date_column)
        if table.columns[date_column] == TEXT
        else F.col(date_column)
    )
    return F.coalesce(F.substring(date_expr.cast("string"), 1, 7), F.lit("undated"))


def get_affected_partitions(table: Table, df: DataFrame) -> set[str]:
    """Collect the distinct partition values of `df`, at most one per calendar month."""
    return {
        partition
        for (partition,) in df.select(partition_expr(table)).distinct().collect()
    }


@contextmanager
def _stage_by_month(table: Table, df: DataFrame) -> Iterator[dict[str, list[str]]]:
    """Stage `df` in one scratch folder per month and yield the paths by month.

    Each task writes its own file per month. The folders exist only until the context exits.
    """
    spark = df.sparkSession
    with short_lived_scratch(spark):
        root = Folder(spark.sparkContext, new_scratch_path(spark, "staged"))
        # A task with more months than concurrent file writers sorts the rest of its split.
        with splits_of(spark, _SPLIT_BYTES):
            months = _write_partitions(
                table,
                df.withColumn(PARTITION_COLUMN, partition_expr(table)),
                root,
                table.name,
            )
        yield {
            month: [f"{root.path}/{table.name}/{PARTITION_COLUMN}={month}"]
            for month in months
        }


def _write_partitions(
    table: Table, df: DataFrame, root: Folder, folder: str
) -> list[str]:
    """Write `df` to a new folder as partitioned Parquet and return the partition values."""
    # No split can be smaller than a row group.
    options = {"parquet.block.size": _SPLIT_BYTES} if table.wide else {}
    df.write.options(**options).parquet(
        f"{root.path}/{folder}", partitionBy=PARTITION_COLUMN
    )
    names = root.names(folder)
    return [
        name.removeprefix(f"{PARTITION_COLUMN}=")
        for name in names
        if name.startswith(f"{PARTITION_COLUMN}=")
    ]
