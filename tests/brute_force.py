"""Naive reference implementations of jobs not expressible in SQL, independent of the library."""

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import NamedTuple

from spendmill.tables import AMOUNT, REPORT_COLUMNS, TIMESTAMP
from tests.support import NOW, ROOT, TENANCY


class Report(NamedTuple):
    texts: list[dict]
    rows: list[dict]
    rejects: list[tuple[int, str, int]]


def decompress_text(content: bytes | None) -> str | None:
    if content is None:
        return None
    text = b""
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        try:
            text += decompressor.decompress(content)
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
        content = decompressor.unused_data
    return text.decode(errors="replace")


def split_csv(text: str) -> list[list[str]] | None:
    """Parse well-formed CSV into lists of fields, or return None on an unterminated quote."""
    records, fields, field, in_quotes = [], [], "", False
    for char in text.removeprefix("\ufeff") + "\n":
        in_quotes ^= char == '"'
        if in_quotes or char not in ",\n":
            field += char
            continue
        fields.append(field.removesuffix("\r") if char == "\n" else field)
        field = ""
        if char == "\n":
            unquoted = [
                f[1:-1].replace('""', '"') if f.startswith('"') else f for f in fields
            ]
            records.append([] if fields == [""] else unquoted)
            fields = []
    return None if in_quotes else records


def number(text: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    if Decimal(text).copy_abs() >= 10**16:
        return None
    value = Decimal(text).quantize(Decimal("1e-12"), ROUND_HALF_UP, Context(prec=40))
    return value if value.copy_abs() < 10**16 else None


def billing_time(text: str) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", text, re.ASCII):
        return None
    *parts, milliseconds = map(int, re.findall(r"\d+", text))
    try:
        return datetime(*parts, milliseconds * 1000)
    except ValueError:
        return None


def day(text: str | None) -> date | None:
    match = re.match(r"(\d{4})-(\d\d)-(\d\d)", text or "", re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def read_report(content: bytes | None) -> Report | None:
    """Parse a gzipped CSV report, or return None if decompression or parsing fails."""
    text = decompress_text(content)
    records = None if text is None else split_csv(text)
    if records is None:
        return None
    parsers = {AMOUNT: number, TIMESTAMP: billing_time}
    report = Report([], [], [])
    for record_no, fields in enumerate(filter(None, records[1:]), start=1):
        padded = fields + [""] * len(REPORT_COLUMNS)
        raw_row = {
            name: field.strip(" ") for name, field in zip(REPORT_COLUMNS, padded)
        }
        oversized = [
            n
            for n, text in raw_row.items()
            if len(text) > (32767 if n == "tags" else 4000)
        ]
        if oversized:
            report.rejects.append((record_no, oversized[0], len(raw_row[oversized[0]])))
            continue
        report.texts.append(raw_row)
        report.rows.append(
            {
                n: parsers.get(REPORT_COLUMNS[n], str)(v) if v else None
                for n, v in raw_row.items()
            }
        )
    return report


def load(
    files: Iterable[dict], ledger: Iterable[str] = (), days_back: int = 100_000
) -> dict[str, Report | None]:
    """Parse the .csv.gz files in the lookback window that are not yet in the ledger."""
    processed_names = set(ledger)
    return {
        file["object_name"]: read_report(file["content"])
        for file in files
        if file["object_name"].endswith(".csv.gz")
        and file["object_name"] not in processed_names
        and file["last_modified"] >= NOW - timedelta(days=days_back)
    }


def loaded_rows(reports: dict[str, Report | None]) -> list[dict]:
    return [
        {"object_name": name, **row}
        for name, r in reports.items()
        if r
        for row in r.rows
    ]


def total(rows: Iterable[dict], column: str = "effectivecost") -> Decimal:
    decimal_context = Context(prec=60)
    result = Decimal(0)
    for row in rows:
        result = decimal_context.add(result, row[column] or 0)
    return result


def grouped(
    rows: Iterable[dict], key: Callable[[dict], tuple]
) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def is_live(item: dict) -> bool:
    return item.get("lifecycle_state") == "ACTIVE" and item.get("is_accessible") == 1


def apply_refreshes(
    existing_rows: list[dict], items: list[dict], refresh_times: Iterable[datetime]
) -> dict[str, dict]:
    """Apply one refresh per timestamp, row by row, and return the compartments keyed by ID."""
    table = defaultdict(lambda: defaultdict(lambda: None, times_deleted=0))
    for row in existing_rows:
        table[row["compartment_id"]].update(row)
    _set_hierarchy_fields(table)
    for refresh_ts in sorted(refresh_times):
        metadata = {
            "tenancy_id": ROOT,
            "region_name": TENANCY.region,
            "last_refresh_ts": refresh_ts,
        }
        for item in sorted(items, key=lambda item: (item["page"], item["pos"])):
            if item["listed_at"] == refresh_ts and is_live(item):
                table[item["compartment_id"]].update(item | metadata)
        table[ROOT].update(
            metadata,
            compartment_id=ROOT,
            parent_id=None,
            name="TENANCY_ROOT",
            description="Root tenancy node",
            lifecycle_state="ACTIVE",
        )
        for row in table.values():
            if row["last_refresh_ts"] < refresh_ts and row["lifecycle_state"] not in (
                None,
                "DELETED",
            ):
                row.update(lifecycle_state="DELETED", last_refresh_ts=refresh_ts)
                row["times_deleted"] += 1
        _set_hierarchy_fields(table)
    return dict(table)


def _set_hierarchy_fields(table: dict[str, dict]) -> None:
    stack = [(table[ROOT], [])] if ROOT in table else []
    while stack:
        row, ancestor_names = stack.pop()
        path_names = [*ancestor_names, row["name"] or ""]
        row.update(
            hierarchy_level=len(ancestor_names), hierarchy_path=" / ".join(path_names)
        )
        stack += [
            (child, path_names)
            for child_id, child in table.items()
            if child["parent_id"] == row["compartment_id"] and child_id != ROOT
        ]
