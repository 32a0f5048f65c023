"""Test data builders and assertion helpers."""

import csv
import gzip
import io
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendmill import tables
from spendmill.operators.joins import BROADCAST_LIMIT_SETTING
from spendmill.settings import Tenancy
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import REPORT_COLUMNS, Table

NOW = datetime(2025, 7, 1)
ROOT = "tenancy.main"
TENANCY = Tenancy(ROOT, "north-harbor-1")
HEADER = ",".join(REPORT_COLUMNS)
NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    tables.TIMESTAMP: pa.timestamp("us"),
    tables.AMOUNT: pa.decimal128(28, 12),
    tables.TOTAL: pa.decimal128(38, 12),
}

# Maps each extract table to the warehouse-only columns that an extract omits.
_EXTRACT_TABLES = {
    tables.COST_ROWS: {"object_name"},
    tables.REPORT_FILES: set(),
    tables.LOADED_FILES: {"rows_loaded", "rows_rejected"},
    tables.LOAD_FAILURES: set(),
    tables.COMPARTMENTS: {
        *("hierarchy_level", "hierarchy_path", "times_deleted"),
        *("listed_at", "page", "pos"),
    },
    tables.COMPARTMENT_LISTINGS: set(),
    tables.REFRESH_RUNS: set(),
    tables.JOB_RUNS: set(),
    tables.SCHEDULED_JOBS: set(),
    Table("traced_files", tables.LOADED_FILES.columns): {"rows_rejected"},
    Table("traced_cost_rows", tables.COST_ROWS.columns): set(),
}


def hours_ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the table's full schema, filling missing columns with nulls."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_extract(folder: Path, **rows: list[dict]) -> str:
    """Write an extract as Parquet files. Omitted tables are written empty."""
    for table, warehouse_columns in _EXTRACT_TABLES.items():
        arrow_table = make_arrow_table(table, rows.get(table.name, [])).drop_columns(
            list(warehouse_columns)
        )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def read_extract(folder: str) -> dict[str, list[dict]]:
    names = (table.name for table in _EXTRACT_TABLES)
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in names
    }


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in _EXTRACT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def charge(cost: object = 1, day: str = "2025-06-01", **values: object) -> dict:
    return {
        "effectivecost": Decimal(cost),
        "chargeperiodstart": f"{day}T10:00Z",
        **values,
    }


def append_rows(warehouse: Warehouse, table: Table, rows: Iterable[dict]) -> None:
    """Append rows to a table in a separate warehouse run."""
    with warehouse.run("test") as run:
        run.append(table, make_df(warehouse.spark, table, rows))


def record(**values: object) -> str:
    """Build one CSV report line without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values.get(name, "") for name in REPORT_COLUMNS)
    return buffer.getvalue().removesuffix("\r\n")


def report(*lines: str, header: str = HEADER, end: str = "\n") -> bytes:
    return gzip.compress(
        "".join(line + end for line in (header, *lines)).encode(), mtime=0
    )


def make_file_entry(
    name: str, content: bytes | None, last_modified: datetime = NOW
) -> dict:
    return {"object_name": name, "last_modified": last_modified, "content": content}


def write_folder(folder: Path, files: Iterable[dict]) -> str:
    """Write file entries to a folder on disk and set their modification times."""
    folder.mkdir(parents=True, exist_ok=True)
    for file in files:
        path = folder / file["object_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        since_epoch = file["last_modified"].replace(
            tzinfo=UTC
        ) - datetime.fromtimestamp(0, UTC)
        mtime_ns = since_epoch // timedelta(microseconds=1) * 1000
        os.utime(path, ns=(mtime_ns, mtime_ns))
    return str(folder)


def compartment(
    compartment_id: str, parent_id: str | None = ROOT, **values: object
) -> dict:
    return {
        "compartment_id": compartment_id,
        "parent_id": parent_id,
        "tenancy_id": ROOT,
        "name": compartment_id.upper(),
        "lifecycle_state": "ACTIVE",
        "last_refresh_ts": hours_ago(10),
        **values,
    }


def make_listing_item(
    compartment_id: str, parent_id: str | None = ROOT, **values: object
) -> dict:
    return {
        "compartment_id": compartment_id,
        "parent_id": parent_id,
        "name": compartment_id.upper(),
        "lifecycle_state": "ACTIVE",
        "is_accessible": 1,
        "listed_at": NOW,
        "page": 1,
        "pos": 1,
        **values,
    }


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    values = (
        column.to_pylist() for column in (result.select(columns) if columns else result)
    )
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def _sort_key(row: tuple) -> list:
    non_float_values = (value for value in row if not isinstance(value, float))
    return [
        f"{v + 0:.12f}" if isinstance(v, Decimal | int) else repr(v)
        for v in non_float_values
    ]
