"""Split UTF-8 CSV into complete records that Spark can parse individually.

Fields are comma-delimited and may be double-quoted. Quoted fields can contain commas, line breaks
and escaped (doubled) quotes. Lines end in LF or CRLF. Backslashes, lone CRs and quotes in the
middle of a field are treated as literal text.
"""

import codecs
import csv
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from spendmill.sources.tasks.files import READ_SIZE
from spendmill.sources.tasks.long_records import LongRecord

_FIELD_PATTERN = rb'(?: *+"(?:[^"]++|"")*+"|(?! *+"))[^,\n]*+'
_RECORD_RE = re.compile(rb"(%s(?:,%s)*+)\n" % (_FIELD_PATTERN, _FIELD_PATTERN))

# Matches the field after a comma, capturing its quoted part and any unquoted remainder.
_FIELD_PARTS_RE = re.compile(rb',(?: *+"((?:[^"]++|"")*+)"?)?([^,]*+)')

# Outside quotes, `from_csv` treats this character as a record terminator.
_SPARK_LINE_END_RE = re.compile("\uffff".encode())

_IS_QUOTE_BOUNDARY = np.isin(np.arange(256), list(b',\n"'))

# A record still incomplete after this many bytes is parsed incrementally instead of buffered.
_HELD_RECORD_BYTES = 16 << 20


def split_records(stream: BinaryIO, fields: int) -> Iterator[list[bytes | LongRecord]]:
    """Yield batches of records with normalized quoting and no line terminators.

    A record too long to buffer is yielded as a `LongRecord` with its first `fields` fields. Empty
    lines are preserved. Raises `csv.Error` if the stream ends inside a quoted field.
    """
    remainder = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    at_eof = False
    long_record = None
    while not at_eof:
        chunk = stream.read(max(READ_SIZE, len(remainder)))
        at_eof = not chunk
        if not (chunk or remainder or long_record):
            break
        data = remainder + (chunk or b"\n")
        remainder = b""
        if long_record:
            if (data := long_record.feed(data)) is None:
                continue
            yield [long_record]
        records, remainder = _split_complete_records(data)
        yield records
        long_record = (
            LongRecord(fields) if len(remainder) > _HELD_RECORD_BYTES else None
        )
    if remainder or long_record:
        raise csv.Error("the file ends inside a quoted field")


def split_record(record: bytes) -> list[str]:
    """Split a record into fields. Used for the few records inspected before Spark parses them."""
    return [
        (quoted.replace(b'""', b'"') + unquoted).decode(errors="replace")
        for quoted, unquoted in _FIELD_PARTS_RE.findall(b"," + record)
    ]


def join_record(fields: list[str]) -> bytes:
    """Serialize the fields as a CSV record, quoting every field."""
    return ",".join('"' + field.replace('"', '""') + '"' for field in fields).encode()


def _split_complete_records(data: bytes) -> tuple[list[bytes], bytes]:
    """Return the complete records at the start of `data` and the remaining bytes.

    As long as quotes enclose entire fields, a newline is inside a field if an odd number of quotes
    precede it. A record with irregular quoting is split field by field and requoted, and the quote
    count restarts after it.
    """
    # The appended newlines act as sentinels before the first byte (index -1) and after the last.
    byte_values = np.frombuffer(data + b"\n\n", np.uint8)
    quotes = np.flatnonzero(byte_values == ord('"'))
    newlines = np.flatnonzero(byte_values[:-2] == ord("\n"))
    next_pos = quotes + 1
    next_pos += (byte_values[next_pos] == ord("\r")) & (
        byte_values[next_pos + 1] == ord("\n")
    )
    can_open = _IS_QUOTE_BOUNDARY[byte_values[quotes - 1]]
    can_close = _IS_QUOTE_BOUNDARY[byte_values[next_pos]]
    spark_line_ends = [match.start() for match in _SPARK_LINE_END_RE.finditer(data)]

    # Precompute both parities, since counting can restart after an even or odd number of quotes.
    quotes_before = np.searchsorted(quotes, newlines)
    record_ends = [newlines[quotes_before % 2 == parity].tolist() for parity in (0, 1)]
    irregular_positions = [
        sorted(
            quotes[parity::2][~can_open[parity::2]].tolist()
            + quotes[1 - parity :: 2][~can_close[1 - parity :: 2]].tolist()
            + [*spark_line_ends, len(data)]
        )
        for parity in (0, 1)
    ]

    records, start = [], 0
    while True:
        parity = np.searchsorted(quotes, start) % 2
        irregular_pos = irregular_positions[parity][
            bisect_left(irregular_positions[parity], start)
        ]
        lo = bisect_left(record_ends[parity], start)
        hi = bisect_left(record_ends[parity], irregular_pos)
        boundaries = [start - 1, *record_ends[parity][lo:hi]]
        records += [
            data[prev + 1 : end].removesuffix(b"\r")
            for prev, end in pairwise(boundaries)
        ]
        start = boundaries[-1] + 1
        if irregular_pos == len(data) or not (
            irregular_match := _RECORD_RE.match(data, start)
        ):
            return records, data[start:]
        records.append(
            join_record(split_record(irregular_match[1].removesuffix(b"\r")))
        )
        start = irregular_match.end()
