"""Locations a query can read from: a live deployment or an extract of its tables."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.settings import COMPARTMENT_JOB, Tenancy, utc_now
from spendmill.sources.folders import Folder
from spendmill.sources.parquet import STREAM_OPTIONS, Reader, scan, scan_stream
from spendmill.sources.report_files import list_folder, watch_folder
from spendmill.sources.run_log import as_job_runs, as_refresh_runs
from spendmill.sources.scratch import new_scratch_path
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import (
    COMPARTMENT_LISTINGS,
    COST_ROWS,
    DAILY_COST,
    JOB_RUNS,
    LOADED_FILES,
    REFRESH_RUNS,
    REPORT_FILES,
    Table,
)

_DEPLOYMENT_FILE = "deployment.json"

# Timestamps in JSON listings are UTC, with or without the Z suffix.
_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']"

# Spark config key and environment variable for each metadata value an extract doesn't store.
_ROOT_ID_KEYS = "spark.spendmill.extract.rootId", "SPENDMILL_EXTRACT_ROOT_ID"
_REGION_KEYS = "spark.spendmill.extract.region", "SPENDMILL_EXTRACT_REGION"
_TAKEN_AT_KEYS = "spark.spendmill.extract.takenAt", "SPENDMILL_EXTRACT_TAKEN_AT"

# An extract's lineage tables: the ledger with row counts, and the raw table with source files.
_LINEAGE_TABLE_NAMES = {LOADED_FILES: "traced_files", COST_ROWS: "traced_cost_rows"}

_LISTING_PREFIX = "listed_at="


@dataclass(frozen=True)
class Extract:
    """A read-only folder with one Parquet file or folder, `<table>.parquet`, per table."""

    spark: SparkSession
    folder: str
    other_names: Mapping[Table, str] = field(default_factory=dict)

    @property
    def tenancy(self) -> Tenancy:
        return Tenancy(self._fact(*_ROOT_ID_KEYS), self._fact(*_REGION_KEYS))

    @property
    def now(self) -> datetime:
        return datetime.fromisoformat(self._fact(*_TAKEN_AT_KEYS))

    def traced(self) -> Self:
        """Return a copy that reads the ledger and raw table with source file lineage."""
        return replace(self, other_names=_LINEAGE_TABLE_NAMES)

    def paths(self, table: Table) -> list[str]:
        return [f"{self.folder.rstrip('/')}/{self._file_name(table)}"]

    def holds(self, table: Table) -> bool:
        """Return whether the table exists. An extract may omit tables its queries don't need."""
        return Folder(self.spark.sparkContext, self.folder).exists(
            self._file_name(table)
        )

    def read(self, table: Table) -> DataFrame:
        return scan(self.spark, table, self.paths(table))

    def stream(self, table: Table) -> DataFrame:
        return scan_stream(self.spark, table, *self.paths(table))

    def published_snapshot(self) -> None:
        """Return None, since an extract has no derived tables."""
        return None

    def runs(self) -> DataFrame:
        """Return the runs logged at start. In an extract, these are the compartment refreshes."""
        return _with_compartment_job_name(self.read(REFRESH_RUNS))

    def _file_name(self, table: Table) -> str:
        return f"{self.other_names.get(table, table.name)}.parquet"

    def _fact(self, conf_key: str, env_var: str) -> str:
        if value := self.spark.conf.get(conf_key, None) or os.environ.get(env_var):
            return value
        raise LookupError(
            f"to describe the extract {self.folder}, set {conf_key} or {env_var}"
        )


@dataclass(frozen=True)
class Inputs:
    """A deployment's input folders for reports and compartment listings (Parquet or JSON Lines)."""

    report_folder: str
    listing_folder: str
    listing_format: str = "parquet"


class Deployment:
    """A warehouse together with the tenancy it tracks and its input folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, root)
        if not self.warehouse.folder.exists(_DEPLOYMENT_FILE):
            raise FileNotFoundError(
                f"{root} is no deployment yet: set it up with `init`"
            )
        config = self.warehouse.folder.read_json(_DEPLOYMENT_FILE)
        self.tenancy = Tenancy(**config["tenancy"])
        self.inputs = Inputs(**config["inputs"])

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, tenancy: Tenancy, inputs: Inputs
    ) -> Self:
        config = {"tenancy": asdict(tenancy), "inputs": asdict(inputs)}
        Folder(spark.sparkContext, root).publish_json(_DEPLOYMENT_FILE, config)
        return cls(spark, root)

    @property
    def now(self) -> datetime:
        return utc_now()

    def paths(self, table: Table) -> list[str]:
        return self.warehouse.view().paths(table)

    def read(self, table: Table) -> DataFrame:
        """Read a table or input. Both run history tables are unioned with the warehouse run log."""
        if table is REPORT_FILES:
            return list_folder(self.spark, self.inputs.report_folder)
        if table is COMPARTMENT_LISTINGS:
            return self._listings(self.spark.read)
        df = self.warehouse.read(table)
        if table is REFRESH_RUNS:
            return df.unionByName(as_refresh_runs(self.warehouse.runs()))
        if table is JOB_RUNS:
            return df.unionByName(as_job_runs(self.warehouse.runs()))
        return df

    def stream(self, table: Table) -> DataFrame:
        """Return a streaming DataFrame over the report or listing input folder."""
        if table is REPORT_FILES:
            return watch_folder(self.spark, self.inputs.report_folder)
        if table is COMPARTMENT_LISTINGS:
            return self._listings(self.spark.readStream.options(**STREAM_OPTIONS))
        raise ValueError(f"a deployment streams its inputs only, not {table.name}")

    def published_snapshot(self) -> DataFrame | None:
        """Return the daily snapshot currently served to dashboards, or None if not yet built."""
        view = self.warehouse.view()
        return view.read(DAILY_COST) if view.version(DAILY_COST) else None

    def traced(self) -> Self:
        """Return self, since a deployment's tables already include source file lineage."""
        return self

    def runs(self) -> DataFrame:
        """Return all job runs, including unfinished runs and refreshes from an imported log."""
        return self.warehouse.runs().unionByName(
            _with_compartment_job_name(self.warehouse.read(REFRESH_RUNS))
        )

    def latest_listings(self, after: datetime | None = None) -> DataFrame:
        """Read the latest listing and any fetched later than `after`, pruning other partitions.

        Pruning requires `listed_at=<time>` partition folders. Without them, all listings are read.
        """
        if not (folders := self._listing_folders()):
            return self.read(COMPARTMENT_LISTINGS)
        newer = {
            name for name, listed_at in folders.items() if after and listed_at > after
        }
        return self._listings(
            self.spark.read, sorted(newer | {max(folders, key=folders.get)})
        )

    def _listing_folders(self) -> dict[str, datetime]:
        names = Folder(self.spark.sparkContext, self.inputs.listing_folder).names()
        visible = [name for name in names if not name.startswith(("_", "."))]
        if not all(name.startswith(_LISTING_PREFIX) for name in visible):
            return {}
        timestamps = (
            unquote(name.removeprefix(_LISTING_PREFIX)).rstrip("Z") for name in visible
        )
        return dict(zip(visible, map(datetime.fromisoformat, timestamps), strict=True))

    def _listings(self, reader: Reader, subfolders: Sequence[str] = ()) -> DataFrame:
        folder = self.inputs.listing_folder
        is_partitioned = subfolders or self._listing_folders()
        # Fail fast: skipping a malformed page would mark its compartments as deleted.
        return reader.load(
            [f"{folder}/{name}" for name in subfolders] or folder,
            format=self.inputs.listing_format,
            schema=COMPARTMENT_LISTINGS.ddl,
            mode="FAILFAST",
            timestampNTZFormat=_JSON_TIME_FORMAT,
            **{"basePath": folder} if is_partitioned else {"recursiveFileLookup": True},
        )


Location = Extract | Deployment


def open_location(spark: SparkSession, path: str) -> Location:
    """Open `path` as a deployment if it has a deployment file, otherwise as an extract."""
    if Folder(spark.sparkContext, path).exists(_DEPLOYMENT_FILE):
        return Deployment(spark, path)
    return Extract(spark, path)


def create_scratch_warehouse(location: Location, *tables: Table) -> Warehouse:
    """Create a scratch warehouse seeded with `tables` from `location`, which is never modified."""
    source_paths = {table: location.paths(table) for table in tables}
    return Warehouse.adopt(
        location.spark, new_scratch_path(location.spark, "trial"), source_paths
    )


def _with_compartment_job_name(refresh_runs: DataFrame) -> DataFrame:
    return refresh_runs.withColumn("job_name", F.lit(COMPARTMENT_JOB))
