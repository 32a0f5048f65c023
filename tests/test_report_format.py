"""How the bytes of a report become verdicts and fields.

All reports are made up for the tests, and the broken ones are broken on purpose.
"""

import csv
import gzip
import io
import tracemalloc
from random import Random
from unittest.mock import Mock, patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmill.sources.report_records import is_charge, read_records
from spendmill.sources.tasks import csv_text, reports
from spendmill.tables import REPORT_COLUMNS, REPORT_FILES
from tests.support import assert_same_rows, make_df, make_file_entry, collect_sorted

COLUMN_LIMITS = {"a": 8, "b": 8, "c": 12}
VALID_GZIP = gzip.compress(b"a,b,c\n" + b"1,2,3\n" * 50)
ROW_WITHIN_LIMITS = f"  {'é' * 8}  ,,{'x' * 12},{'x' * 99}"
OVERSIZED_FIELDS_GZIP = gzip.compress(
    f'a,b,c\n{ROW_WITHIN_LIMITS}\n\n"two\nrows",{"x" * 9},{"x" * 13}\n,,{"x" * 13}'.encode()
)

CSV_FRAGMENTS = [
    b" ",
    b",",
    b'"',
    b"\n",
    b"\r",
    b"\r\n",
    b"xxxxx",
    b"     ",
    b"\xc3\xa9",
    b"\xc3",
]

# The text after the header, and the first three fields of its records.
EDGE_CASES = {
    b"1,2,3": [("1", "2", "3")],
    b'1,2,"3"\r\n\r\n\n4,5,6\r\n': [("1", "2", "3"), ("4", "5", "6")],
    b"1\n2,3,4" + b",5" * 30_000: [("1", None, None), ("2", "3", "4")],
    b' 1 ," 2 ",\t3\n': [("1", "2", "\t3")],
    b',,\n \n""\n': [(None, None, None)] * 3,
    b'"x,y","x\r\ny","x""y"\n': [("x,y", "x\r\ny", 'x"y')],
    b'#x\\,"y\\",NULL\n': [("#x\\", "y\\", "NULL")],
    b'5" disk,2,3\n4,5,7" disk\n': [("4", "5", '7" disk'), ('5" disk', "2", "3")],
    b'1, "x,y" ,3\n\n': [("1", "x,y", "3")],
    b'"1"\t,"x"y,"3"\r,4': [("1\t", "xy", "3\r")],
    b'x\ry,\x00,"\x00"""\n\x00': [("x\ry", "\x00", '\x00"'), ("\x00", None, None)],
    b"\xff,2,3\n\xef\xbb\xbf\n": [("\ufffd", "2", "3"), ("\ufeff", None, None)],
    b"1,x\xef\xbf\xbfy,3": [("1", "x\uffffy", "3")],
}


def assert_parsed(spark, cases: dict[bytes, list[tuple]]) -> None:
    header = b'\xef\xbb\xbf"any",names\n'
    files = [
        make_file_entry(repr(text), gzip.compress(header + text)) for text in cases
    ]
    records = read_records(make_df(spark, REPORT_FILES, files)).filter(is_charge())
    expected = [
        (repr(text), *fields) for text, rows in cases.items() for fields in rows
    ]
    assert_same_rows(
        collect_sorted(records, "object_name", *list(REPORT_COLUMNS)[:3]), expected
    )


def parse_report_file(
    content: bytes, reject_limit: int = 100
) -> tuple[dict, list[bytes]]:
    """The file's verdict and its accepted records, without Spark. It can be opened once."""
    *blocks, last = reports.read_blocks(
        [io.BytesIO(content)].pop, COLUMN_LIMITS, reject_limit
    )
    return last["verdict"], [record for block in blocks for record in block["records"]]


def test_fields_bind_to_columns_by_position(spark):
    assert_parsed(spark, EDGE_CASES)


def test_random_text_is_parsed_as_by_the_csv_module(spark):
    def records(text: str) -> list[tuple]:
        *lines, last = csv.reader(
            io.StringIO(text + "\nend", newline=""), skipinitialspace=True
        )
        whole = filter(None, lines) if last == ["end"] else []
        return [
            tuple(field.strip(" ") or None for field in [*line, "", ""][:3])
            for line in whole
        ]

    random = Random(1)
    pieces = [*' ,,""\n\t\\\x00#xé\uffff\U0001f600', "\r\n", '","', ',"', '",', '""']
    texts = (
        "".join(random.choices(pieces, k=random.randrange(12))) for _ in range(20_000)
    )
    assert_parsed(spark, {text.encode(): records(text) for text in texts})


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.text(' ,"\n\rxé', max_size=30), st.integers(1, 8))
def test_it_does_not_matter_where_reads_and_gzip_members_end(text, size):
    def parsed(*members: bytes) -> tuple:
        verdict, records = parse_report_file(b"".join(map(gzip.compress, members)))
        fields = map(csv_text.split_record, records)
        return verdict, [[field.strip(" ") for field in record] for record in fields]

    data = text.encode()
    whole = parsed(data)
    with patch.object(csv_text, "READ_SIZE", size):
        assert parsed(data[:size], data[size:]) == whole


@pytest.mark.parametrize(
    "content", [b"", gzip.compress(b""), gzip.compress(b"a,b,c")], ids=len
)
def test_a_file_without_records_loads_as_empty(content):
    assert parse_report_file(content) == ({"rows_loaded": 0, "rows_rejected": 0}, [])


@pytest.mark.parametrize(
    "content",
    [
        b"a,b\n1,2\n",
        VALID_GZIP[:-9],
        VALID_GZIP[:-8] + bytes(8),
        VALID_GZIP + gzip.compress(b'4,"5\n6\n'),
    ],
    ids=["plain text", "cut off", "wrong checksum", "open quote"],
)
def test_a_broken_file_gives_not_even_its_first_records(content):
    with patch.object(csv_text, "READ_SIZE", 16):
        verdict, records = parse_report_file(content)
    assert verdict["error_message"] and not records


def test_an_open_quote_cannot_fill_the_memory():
    content = gzip.compress(b'a\n"' + b"x\n" * 5_000_000)
    with patch.multiple(csv_text, READ_SIZE=1 << 12, _HELD_RECORD_BYTES=1 << 12):
        tracemalloc.start()
        verdict, _ = parse_report_file(content)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert "inside a quoted field" in verdict["error_message"] and peak < 1_000_000


@settings(deadline=None, database=None, derandomize=True, max_examples=2000)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=25).map(b"".join),
    st.integers(1, 6),
)
def test_a_record_too_long_to_hold_fares_like_any_other(data, size):
    def parsed() -> tuple:
        verdict, records = parse_report_file(content)
        rejects = reports.read_rejects(lambda: io.BytesIO(content), COLUMN_LIMITS)
        fields = [
            [field.strip(" ") for field in csv_text.split_record(each)]
            for each in records
        ]
        padded = [[*record, "", ""][:3] for record in fields]
        return verdict, padded, [reject | {"record": None} for reject in rejects]

    content = gzip.compress(b"header\n" + data)
    held = parsed()
    with patch.multiple(csv_text, READ_SIZE=size, _HELD_RECORD_BYTES=size):
        assert parsed() == held


def test_only_the_record_with_a_stray_quote_is_quoted_anew():
    tidy = [b'1,"\n",3'] * 500
    _, records = parse_report_file(
        gzip.compress(b"\n".join([b"a,b,c", *tidy, b'5" disk,2', *tidy]))
    )
    assert records == [*tidy, b'"5"" disk","2"', *tidy]


@pytest.mark.parametrize("read", [reports.read_rejects, reports.read_header])
def test_a_passing_error_of_the_store_does_not_shorten_a_report(read):
    with pytest.raises(ConnectionResetError):
        list(read(Mock(side_effect=ConnectionResetError), COLUMN_LIMITS))
    assert list(read(Mock(side_effect=FileNotFoundError), COLUMN_LIMITS)) == []


def test_a_header_without_a_line_end_is_counted_but_not_held():
    content = gzip.compress(b'a, "b,",c' + b",x" * 1000 + b"\r")
    with patch.object(reports, "READ_SIZE", 7):
        [header] = reports.read_header(lambda: io.BytesIO(content), COLUMN_LIMITS)
    assert header == {"header_fields": 1003, "fields": ["a", "b,", "c"]}


def test_oversize_fields_are_measured_in_trimmed_code_points():
    with patch.object(csv_text, "READ_SIZE", 16):
        *rejects, total = reports.read_rejects(
            lambda: io.BytesIO(OVERSIZED_FIELDS_GZIP), COLUMN_LIMITS
        )

    facts = ["record_no", "column_name", "field_length"]
    assert [[row[name] for name in facts] for row in rejects] == [
        [2, "b", 9],
        [3, "c", 13],
    ]
    assert total == {"file_rejects": 2}
    [fitting] = parse_report_file(OVERSIZED_FIELDS_GZIP)[1]
    assert csv_text.split_record(fitting) == ROW_WITHIN_LIMITS.split(",")[:3]


def test_a_file_fails_only_beyond_the_reject_limit():
    assert parse_report_file(OVERSIZED_FIELDS_GZIP, reject_limit=2)[0] == {
        "rows_loaded": 1,
        "rows_rejected": 2,
    }
    verdict, records = parse_report_file(OVERSIZED_FIELDS_GZIP, reject_limit=1)
    assert "2 rejected records" in verdict["error_message"] and not records


@pytest.mark.parametrize(
    "content", [VALID_GZIP, OVERSIZED_FIELDS_GZIP, VALID_GZIP[:-1]], ids=len
)
def test_a_file_too_large_to_hold_is_still_read_once(content):
    verdict, records = parse_report_file(content)
    with patch.object(reports, "_HELD_BYTES", 40), patch.object(
        csv_text, "READ_SIZE", 16
    ):
        found = parse_report_file(content)
    if "error_message" in verdict:
        assert found[0] == verdict | {"void_records": True}
    else:
        assert found == (verdict, records)
