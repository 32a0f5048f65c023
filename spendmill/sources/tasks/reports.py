"""Decompress and validate report files, emitting a status (`verdict`) row for each.

Spark's CSV reader cannot report which file is corrupt: it either fails the whole job or silently
keeps the file's first rows. Here each file is opened once, and its status follows its records.
"""

import codecs
import csv
import gzip
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

from spendmill.sources.tasks.csv_text import split_records, join_record, split_record
from spendmill.sources.tasks.files import FILE_SCHEMA, READ_SIZE, Opener
from spendmill.sources.tasks.long_records import LongRecord

# Maps each report column, in file order, to its maximum length in code points.
FieldLimits = Mapping[str, int]

# `void_records` is true if the file failed after some of its records had already been emitted.
_FILE_STATUS_TYPE = pa.struct(
    {
        "rows_loaded": pa.int64(),
        "rows_rejected": pa.int64(),
        "error_message": pa.string(),
        "void_records": pa.bool_(),
    }
)
_REJECT_FIELDS = [
    ("record_no", pa.int64()),
    ("column_name", pa.string()),
    ("field_length", pa.int64()),
]

FILE_STATUS_SCHEMA = pa.schema([*FILE_SCHEMA, ("verdict", _FILE_STATUS_TYPE)])
BLOCK_SCHEMA = pa.schema(
    [*FILE_STATUS_SCHEMA, ("block_no", pa.int64()), ("records", pa.list_(pa.binary()))]
)
REJECT_SCHEMA = pa.schema(
    [
        *FILE_SCHEMA,
        *_REJECT_FIELDS,
        ("file_rejects", pa.int64()),
        ("record", pa.string()),
    ]
)
HEADER_SCHEMA = pa.schema(
    [*FILE_SCHEMA, ("header_fields", pa.int64()), ("fields", pa.list_(pa.string()))]
)

# Non-retryable errors. Any other storage error may be transient.
_MISSING_OR_CORRUPT_ERRORS = (
    FileNotFoundError,
    gzip.BadGzipFile,
    EOFError,
    zlib.error,
    csv.Error,
)

# Buffer records up to this size until the file's status is known, so they rarely need to be
# dropped downstream.
_HELD_BYTES = 128 << 20


class _Block(NamedTuple):
    accepted: list[bytes]
    rejects: list[dict]
    end: int


def read_blocks(
    opener: Opener, limits: FieldLimits, reject_limit: int, store_may_fail: bool = False
) -> Iterator[dict]:
    """Yield the file's accepted records in blocks, followed by its status row.

    A storage error fails the task, or only this file if `store_may_fail` is set.
    """
    buffered_blocks = []
    accepted_count = 0
    rejected_count = 0
    has_emitted = False
    try:
        for block_no, block in enumerate(_iter_blocks(opener, limits)):
            accepted_count += len(block.accepted)
            rejected_count += len(block.rejects)
            if block.accepted:
                buffered_blocks.append(
                    {"block_no": block_no, "records": block.accepted}
                )
            if block.end > _HELD_BYTES:
                yield from buffered_blocks
                buffered_blocks, has_emitted = [], True
    except (
        (*_MISSING_OR_CORRUPT_ERRORS, OSError)
        if store_may_fail
        else _MISSING_OR_CORRUPT_ERRORS
    ) as error:
        yield {
            "verdict": {
                "error_message": f"unreadable: {error}",
                "void_records": has_emitted,
            }
        }
        return
    if rejected_count > reject_limit:
        message = f"{rejected_count} rejected records, over {reject_limit}"
        yield {"verdict": {"error_message": message, "void_records": has_emitted}}
        return
    yield from buffered_blocks
    yield {"verdict": {"rows_loaded": accepted_count, "rows_rejected": rejected_count}}


def read_verdict(
    opener: Opener, limits: FieldLimits, reject_limit: int
) -> Iterator[dict]:
    """Yield only the file's status row."""
    return (
        row for row in read_blocks(opener, limits, reject_limit) if "verdict" in row
    )


def read_rejects(opener: Opener, limits: FieldLimits) -> Iterator[dict]:
    """Yield any rejected records, followed by their count if the whole file is readable."""
    rejected_count = 0
    with suppress(*_MISSING_OR_CORRUPT_ERRORS):
        for block in _iter_blocks(opener, limits):
            rejected_count += len(block.rejects)
            yield from block.rejects
        if rejected_count:
            yield {"file_rejects": rejected_count}


def read_header(opener: Opener, limits: FieldLimits) -> Iterator[dict]:
    """Yield the header's field count and the fields that map to report columns.

    Yields nothing if the file is missing, is empty or cannot be fully decompressed.
    """
    header = LongRecord(len(limits))
    with suppress(*_MISSING_OR_CORRUPT_ERRORS), opener() as compressed, gzip.open(
        compressed
    ) as stream:
        chunk = stream.readline(READ_SIZE).removeprefix(codecs.BOM_UTF8)
        while not chunk.endswith(b"\n") and (next_chunk := stream.readline(READ_SIZE)):
            header.feed(chunk[:-1])
            chunk = chunk[-1:] + next_chunk
        # The header ends at the first line break, even inside a quoted field.
        header.feed(chunk.removesuffix(b"\r\n").removesuffix(b"\n") + b" ")
        while stream.read(READ_SIZE):
            pass
        if stream.tell():
            yield {"header_fields": header.field_count, "fields": header.texts}


def _iter_blocks(opener: Opener, limits: FieldLimits) -> Iterator[_Block]:
    """Yield blocks of accepted and rejected records, skipping the header and empty lines.

    Only records long enough to exceed a field limit are split and validated.
    """
    record_count = 0
    at_header = True
    min_limit = min(limits.values())
    with opener() as compressed, gzip.open(compressed) as stream:
        for lines in split_records(stream, len(limits)):
            if at_header and lines:
                lines, at_header = lines[1:], False
            accepted, rejects = [], []
            for record_no, record in enumerate(
                filter(None, lines), start=record_count + 1
            ):
                if isinstance(record, LongRecord):
                    fields, lengths = record.texts, record.lengths
                    record = join_record(fields)
                elif len(record) > min_limit:
                    # Drop extra fields here, since Spark's parser fails at around 20,000 fields.
                    fields = split_record(record)[: len(limits)]
                    lengths = [len(field.strip(" ")) for field in fields]
                else:
                    accepted.append(record)
                    continue
                if oversized_field := _find_first_oversize_field(lengths, limits):
                    text = record.decode(errors="replace")
                    rejects.append(
                        {"record_no": record_no, **oversized_field, "record": text}
                    )
                else:
                    accepted.append(join_record(fields))
            record_count += len(accepted) + len(rejects)
            yield _Block(accepted, rejects, stream.tell())


def _find_first_oversize_field(lengths: list[int], limits: FieldLimits) -> dict | None:
    for length, (name, limit) in zip(lengths, limits.items()):
        if length > limit:
            return {"column_name": name, "field_length": length}
    return None
