"""Parse listed report files into typed charge records.

A report is a gzip-compressed UTF-8 CSV file with a header. Fields map to the 49 report columns by
position: missing fields are null and extra fields are dropped. Values are trimmed of spaces, and
blank or unparseable values become null. A record with an oversized field is rejected. The whole
file fails if it is missing, cannot be decompressed, ends inside a quoted field or has too many
rejected records.

Python tasks only decompress the files and split them into records. Spark handles parsing and all
later steps.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.amounts import parse_amount
from spendmill.functions.times import parse_billing_time
from spendmill.operators.joins import lookup
from spendmill.settings import REJECT_LIMIT, MAX_TAGS_LENGTH, MAX_TEXT_LENGTH
from spendmill.sources.report_files import (
    Volume,
    map_files,
    measure_volume,
    file_size_bytes,
)
from spendmill.sources.scratch import materialize
from spendmill.sources.tasks import reports as tasks
from spendmill.sources.tasks.files import FileReader
from spendmill.tables import AMOUNT, REPORT_COLUMNS, TEXT, TIMESTAMP

FIELD_LIMITS = {
    name: MAX_TAGS_LENGTH if name == "tags" else MAX_TEXT_LENGTH
    for name in REPORT_COLUMNS
}
PARSERS = {AMOUNT: parse_amount, TIMESTAMP: parse_billing_time}

LARGE_FILE_SETTING = "spark.spendmill.largeFileBytes"
_DEFAULT_LARGE_FILE_BYTES = 8 * 1024 * 1024

_CSV_SCHEMA = ", ".join(f"{name} {TEXT}" for name in REPORT_COLUMNS)
_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_records(files: DataFrame, reject_limit: int = REJECT_LIMIT) -> DataFrame:
    """Return one row per accepted record, plus one status (`verdict`) row per file.

    Report columns are strings. The decompressed records are staged until every file's status is
    known, so records from failed files are excluded.
    """
    read = partial(tasks.read_blocks, limits=FIELD_LIMITS, reject_limit=reject_limit)
    blocks = materialize(_read_blocks(files, read, measure_volume(files)), "blocks")
    records = drop_failed_file_records(
        blocks.filter(is_charge()), get_file_statuses(blocks)
    )
    return _parse_blocks(records.unionByName(blocks.filter(~is_charge())))


def stream_records(
    files: DataFrame,
    reject_limit: int = REJECT_LIMIT,
    volume: Volume | None = None,
    store_may_fail: bool = False,
) -> DataFrame:
    """Like `read_records`, but the caller must stage the rows and drop those from failed files.

    If `store_may_fail` is set, a storage error fails the file instead of the task.
    """
    options = {
        "limits": FIELD_LIMITS,
        "reject_limit": reject_limit,
        "store_may_fail": store_may_fail,
    }
    read = partial(tasks.read_blocks, **options)
    return _parse_blocks(_read_blocks(files, read, volume or measure_volume(files)))


def drop_failed_file_records(records: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Drop records that were emitted from large files before those files failed."""
    failed_files = file_statuses.filter("void_records").select("object_name")
    return lookup(records, failed_files, "object_name", "left_anti")


def read_charges(files: DataFrame) -> DataFrame:
    """Return the typed rows a load would add, with their file's name and modification time."""
    return cast_report_columns(read_records(files)).filter(is_charge()).drop("verdict")


def read_file_statuses(files: DataFrame, reject_limit: int = REJECT_LIMIT) -> DataFrame:
    """Return each listed file's status (see `get_file_statuses`) without parsing its records."""
    read = partial(tasks.read_verdict, limits=FIELD_LIMITS, reject_limit=reject_limit)
    return get_file_statuses(map_files(files, read, tasks.FILE_STATUS_SCHEMA)).drop(
        "void_records"
    )


def read_rejects(files: DataFrame) -> DataFrame:
    """Return each rejected `record` with its number in the file and its first oversized field."""
    read = partial(tasks.read_rejects, limits=FIELD_LIMITS)
    staged = materialize(map_files(files, read, tasks.REJECT_SCHEMA), "rejects")
    reject_counts = staged.filter("file_rejects IS NOT NULL").select(
        "object_name", "file_rejects"
    )
    rejects = staged.filter("file_rejects IS NULL").drop("file_rejects")
    return lookup(rejects, reject_counts, "object_name", "inner")


def read_headers(files: DataFrame) -> DataFrame:
    """Return each header's field count (`header_fields`) and the `fields` that map to columns.

    Files that are empty or cannot be fully decompressed are skipped.
    """
    return map_files(
        files, partial(tasks.read_header, limits=FIELD_LIMITS), tasks.HEADER_SCHEMA
    )


def is_charge() -> Column:
    """Return a predicate that matches record rows, but not status rows, from `read_records`."""
    return F.col("verdict").isNull()


def cast_report_columns(records: DataFrame) -> DataFrame:
    """Parse the amount and timestamp columns from strings into their declared types."""
    dtypes = {name: dtype for name, dtype in REPORT_COLUMNS.items() if dtype in PARSERS}
    return records.withColumns(
        {name: PARSERS[dtype](F.col(name)) for name, dtype in dtypes.items()}
    )


def get_file_statuses(records: DataFrame) -> DataFrame:
    """Return one row per file with `rows_loaded` and `rows_rejected`, or an `error_message`."""
    return records.filter(~is_charge()).select(
        "object_name",
        "verdict.rows_loaded",
        "verdict.rows_rejected",
        F.substring("verdict.error_message", 1, MAX_TEXT_LENGTH).alias("error_message"),
        "verdict.void_records",
    )


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    file_cols = ["object_name", "last_modified", "verdict"]
    fields = F.from_csv(F.col("record").cast(TEXT), _CSV_SCHEMA, _CSV_OPTIONS)
    # `inline` stops filter pushdown from duplicating `from_csv`, so each record is parsed once.
    return (
        blocks.select(*file_cols, F.explode_outer("records").alias("record"))
        .select(*file_cols, F.inline(F.array(fields)))
        .selectExpr(
            *file_cols,
            *(f"nullif(trim({name}), '') AS {name}" for name in REPORT_COLUMNS),
        )
    )


def _read_blocks(files: DataFrame, read: FileReader, volume: Volume) -> DataFrame:
    """Read the listed files into record blocks and file status rows.

    Gzip is not splittable, so each file is decompressed by one task, which normally also processes
    its blocks. To limit skew, blocks are shuffled across all tasks only for large files that
    exceed twice the average bytes per task.
    """
    spark = files.sparkSession
    decompress = partial(map_files, read=read, schema=tasks.BLOCK_SCHEMA, volume=volume)

    min_threshold = int(
        spark.conf.get(LARGE_FILE_SETTING, str(_DEFAULT_LARGE_FILE_BYTES))
    )
    size_threshold = max(min_threshold, 2 * volume.total_bytes // volume.tasks(spark))
    if volume.largest_bytes <= size_threshold:
        return decompress(files)

    is_large = file_size_bytes(files) > size_threshold
    block_key = ["object_name", "block_no"]
    shuffled_blocks = decompress(files.filter(is_large)).repartition(
        volume.tasks(spark), *block_key
    )
    return decompress(files.filter(~is_large)).unionByName(shuffled_blocks)
