"""Test queries that read report files or replay listings against a pure Python reference."""

from collections import Counter
from functools import cached_property
from operator import itemgetter

import pytest

from spendmill.operators.daily import DAILY_KEYS, DAILY_SUMS
from spendmill.queries import discover_queries, sql
from spendmill.tables import REPORT_COLUMNS, TEXT
from tests import brute_force
from tests.brute_force import day, grouped, loaded_rows, total
from tests.support import (
    NOW,
    assert_same_rows,
    hours_ago,
    read_extract,
    collect_sorted,
    run_sql,
    write_extract,
)


class ExtractCase:
    """Hold an extract's rows as Python objects and run queries against the extract."""

    def __init__(self, spark, folder: str):
        self._spark, self._folder = spark, folder
        self.tables = read_extract(folder)
        self.files = self.tables["report_files"]
        self.ledger = {entry["filename"] for entry in self.tables["loaded_files"]}
        self.items = self.tables["compartment_listings"]
        self.times = sorted({item["listed_at"] for item in self.items})
        self.modified = {
            file["object_name"]: file["last_modified"] for file in self.files
        }

    @cached_property
    def reports(self) -> dict:
        return brute_force.load(self.files)

    def due(self, days_back: int) -> dict:
        return brute_force.load(self.files, self.ledger, days_back)

    def rewritten(self) -> dict:
        loaded_at = {
            entry["filename"]: entry["load_date"]
            for entry in self.tables["traced_files"]
        }
        loaded = (name for name in self.reports if loaded_at.get(name))
        return {
            name: self.reports[name]
            for name in loaded
            if self.modified[name] > loaded_at[name]
        }

    def traced_rows(self, name: str) -> list[dict]:
        return [
            row for row in self.tables["traced_cost_rows"] if row["object_name"] == name
        ]

    def run(self, name: str) -> list[tuple]:
        return collect_sorted(discover_queries()[name](self._spark, self._folder))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def case(request, spark, extracts) -> ExtractCase:
    return ExtractCase(spark, extracts[request.param])


def group_by_day_and_path(rows: list[dict], compartments: dict[str, dict]) -> dict:
    def group_key(row: dict) -> tuple:
        path = compartments.get(row["compartmentid"], {}).get("hierarchy_path")
        return day(row["chargeperiodstart"]), path, row["billingcurrency"]

    return grouped(rows, group_key)


def daily_key(row: dict) -> tuple:
    values = row | {
        "cost_day": day(row["chargeperiodstart"]),
        "cost_end_day": day(row["chargeperiodend"]),
        "tags": row["tags"] and row["tags"][:4000],
    }
    return tuple(values[name] for name in DAILY_KEYS)


def test_backfill(case):
    expected = [tuple(row.values()) for row in loaded_rows(case.due(90))]
    assert_same_rows(case.run("load_reports_backfill"), expected)


def test_incremental_load(case):
    expected = [
        (
            (
                name,
                "LOADED",
                len(report.rows),
                len(report.rejects),
                total(report.rows),
                False,
            )
            if report
            else (name, "FAILED", None, None, None, True)
        )
        for name, report in case.due(1).items()
    ]
    actual = [
        (*row, bool(message)) for *row, message in case.run("load_reports_incremental")
    ]
    assert_same_rows(actual, expected)


def test_streaming_load(case):
    expected = [
        (
            (name, "LOADED", len(report.rows), total(report.rows))
            if report
            else (name, "FAILED", 0, 0)
        )
        for name, report in case.reports.items()
        if name not in case.ledger
    ]
    assert_same_rows(case.run("stream_load_reports"), expected)


def test_restart_after_stop(case):
    newly_loaded = [
        (name, True, len(report.rows))
        for name, report in case.due(90).items()
        if report
    ]
    already_loaded = [(name, False, 0) for name in case.ledger]
    assert_same_rows(case.run("load_restart_after_stop"), newly_loaded + already_loaded)


def test_load_reruns_are_idempotent(case):
    ledger, expected = set(case.ledger), []
    for run_no, days_back in enumerate((1, 90, 90), start=1):
        pending = brute_force.load(case.files, ledger, days_back)
        loaded = {name for name, report in pending.items() if report}
        ledger |= loaded
        counts = (
            len(pending),
            len(loaded),
            len(pending) - len(loaded),
            len(loaded_rows(pending)),
            len(ledger),
        )
        expected.append((run_no, days_back, *counts))
    assert_same_rows(case.run("load_rerun_idempotent"), expected)


def test_retry_failed_files(case):
    def get_expected_outcome(name: str) -> tuple:
        if name not in case.reports:
            return "NOT_LISTED", None
        if case.modified[name] < hours_ago(90 * 24):
            return "AGED_OUT", None
        return (
            ("LOADED", len(case.reports[name].rows))
            if case.reports[name]
            else ("FAILED", None)
        )

    attempts = Counter(failure["filename"] for failure in case.tables["load_failures"])
    backlog = attempts.keys() - case.ledger - {None}
    expected = [(name, attempts[name], *get_expected_outcome(name)) for name in backlog]
    assert_same_rows(case.run("load_retry_failed_files"), expected)


def test_file_validation_results(case):
    expected = [
        (
            (name, len(report.rows), len(report.rejects), False)
            if report
            else (name, None, None, True)
        )
        for name, report in case.reports.items()
    ]
    actual = [
        (*row, bool(message)) for *row, message in case.run("report_file_verdicts")
    ]
    assert_same_rows(actual, expected)


def test_rejected_records(case):
    expected = [
        (name, *reject, len(report.rejects), False)
        for name, report in case.reports.items()
        if report
        for reject in report.rejects
    ]
    assert expected
    assert_same_rows(case.run("report_rejected_records"), expected)


def test_conversion_errors(case):
    raw_records = [
        fields for report in case.reports.values() if report for fields in report.texts
    ]
    rows, expected = loaded_rows(case.reports), []
    for name in (
        name for name, data_type in REPORT_COLUMNS.items() if data_type != TEXT
    ):
        blank = sum(not fields[name] for fields in raw_records)
        converted = sum(row[name] is not None for row in rows)
        expected.append((name, blank, converted, len(rows) - blank - converted))
    assert_same_rows(case.run("report_conversion_errors"), expected)


def test_header_alignment(case):
    expected = []
    for file in case.files:
        if file["object_name"] in case.reports and (
            text := brute_force.decompress_text(file["content"])
        ):
            fields = brute_force.split_csv(text.split("\n")[0])[0]
            pairs = enumerate(zip(fields, REPORT_COLUMNS), start=1)
            mismatches = [
                pos for pos, (field, name) in pairs if field.strip(" ").lower() != name
            ]
            aligned = len(fields) == 49 and not mismatches
            expected.append(
                (
                    file["object_name"],
                    len(fields),
                    len(mismatches),
                    min(mismatches, default=None),
                    aligned,
                )
            )
    assert_same_rows(case.run("report_header_alignment"), expected)


def test_pending_load_quality(case, tmp_path):
    pending_rows = loaded_rows(case.due(1))
    compartments = case.tables["compartments"]
    pending_extract = write_extract(
        tmp_path, cost_rows=pending_rows, compartments=compartments
    )
    expected = run_sql(pending_extract, sql.statement("load_quality"))
    assert_same_rows(case.run("pending_load_quality"), collect_sorted(expected))


def test_late_charge_impact(case):
    def group_key(row: dict) -> tuple:
        return day(row["chargeperiodstart"]), row["billingcurrency"]

    def lag_days(row: dict) -> int:
        return (case.modified[row["object_name"]].date() - group_key(row)[0]).days

    late_rows = [
        row
        for row in loaded_rows(case.due(90))
        if group_key(row)[0] and lag_days(row) > 2
    ]
    existing = grouped(case.tables["cost_rows"], group_key)
    expected = [
        (
            *group,
            len(rows),
            max(map(lag_days, rows)),
            total(rows),
            total(existing.get(group, [])),
        )
        for group, rows in grouped(late_rows, group_key).items()
    ]
    assert_same_rows(case.run("late_charge_impact"), expected)


def test_incremental_merge(case):
    def sum_measures(rows: list[dict]) -> list:
        return [total(rows, column) for column in DAILY_SUMS.values()]

    existing = grouped(case.tables["cost_rows"], daily_key)
    expected = [
        (*group, group not in existing, *sum_measures(rows + existing.get(group, [])))
        for group, rows in grouped(loaded_rows(case.due(1)), daily_key).items()
    ]
    assert_same_rows(case.run("daily_cost_incremental_merge"), expected)


def test_scheduled_cycle(case):
    compartments = brute_force.apply_refreshes(
        case.tables["compartments"], case.items, case.times[-1:]
    )
    groups = group_by_day_and_path(
        case.tables["cost_rows"] + loaded_rows(case.due(1)), compartments
    )
    expected = [(*group, total(rows)) for group, rows in groups.items()]
    assert_same_rows(case.run("scheduled_cycle"), expected)


def test_deployment(case):
    compartments = brute_force.apply_refreshes([], case.items, case.times[-1:])
    groups = group_by_day_and_path(
        loaded_rows(brute_force.load(case.files, days_back=90)), compartments
    )
    expected = [
        (*group, total(rows), total(rows, "billedcost"))
        for group, rows in groups.items()
    ]
    assert_same_rows(case.run("deploy_from_scratch"), expected)


def test_deployment_gates(case):
    compartments = brute_force.apply_refreshes([], case.items, case.times[-1:])
    paths = {key: row.get("hierarchy_path") for key, row in compartments.items()}
    test_load = brute_force.load(case.files, days_back=1)
    backfill = brute_force.load(
        case.files, {name for name in test_load if test_load[name]}, 90
    )
    groups = grouped(loaded_rows(test_load | backfill), daily_key).values()
    failure_flags_by_gate = [
        [path is None for path in paths.values()],
        [
            not day(row["chargeperiodstart"])
            or row["compartmentid"] not in {None, *compartments}
            for row in loaded_rows(test_load)
        ],
        [not report for report in backfill.values()],
        [paths.get(rows[0]["compartmentid"]) is None for rows in groups],
    ]
    expected = []
    for allowed_percent in (0, 25):
        passed = [
            bool(flags) and 100 * sum(flags) <= allowed_percent * len(flags)
            for flags in failure_flags_by_gate
        ]
        for i, flags in enumerate(failure_flags_by_gate):
            result = len(flags), sum(flags), "PASSED" if passed[i] else "FAILED"
            result = result if all(passed[:i]) else (None, None, "SKIPPED")
            expected.append((allowed_percent, i + 1, *result, all(passed)))
    assert_same_rows(case.run("deployment_gates"), expected)


def test_publish_dashboard_table(case):
    before = case.tables["cost_rows"]
    after = before + loaded_rows(case.due(1))
    expected = [
        (
            stage,
            *key,
            total(rows),
            total(row for row in published if row["billingcurrency"] == key[0]),
        )
        for stage, raw, published in [
            (1, before, before),
            (2, after, before),
            (3, after, after),
        ]
        for key, rows in grouped(raw, lambda row: (row["billingcurrency"],)).items()
    ]
    assert_same_rows(case.run("publish_dashboard_table"), expected)


def test_reload_rewritten_reports(case):
    rewritten, expected = case.rewritten(), []
    for name, *entry in (row.values() for row in case.tables["traced_files"]):
        if report := rewritten.get(name):
            outcome = "RELOADED"
            entry = (NOW, len(report.rows))
            rows = report.rows
        else:
            outcome = "FAILED" if name in rewritten else "KEPT"
            rows = case.traced_rows(name)
        expected.append((name, outcome, *entry, len(rows), total(rows)))
    assert rewritten
    assert_same_rows(case.run("reload_rewritten_reports"), expected)


def test_rewritten_report_impact(case):
    expected = []
    for name, report in case.rewritten().items():
        versions = case.traced_rows(name), report.rows if report else []
        for currency in {
            row["billingcurrency"] for rows in versions for row in rows
        } or {None}:
            old, new = (
                [r for r in rows if r["billingcurrency"] == currency]
                for rows in versions
            )
            old_counts, new_counts = (
                Counter(map(itemgetter(*REPORT_COLUMNS), rows)) for rows in (old, new)
            )
            counts = (
                (
                    len(new),
                    (old_counts - new_counts).total(),
                    (new_counts - old_counts).total(),
                )
                if report
                else [None] * 3
            )
            costs = (total(new), total(new) - total(old)) if report else [None] * 2
            expected.append(
                (name, currency, bool(report), len(old), *counts, total(old), *costs)
            )
    assert_same_rows(case.run("rewritten_report_impact"), expected)


def test_compaction(case):
    def month_key(row: dict) -> tuple:
        start = day(row["chargeperiodstart"])
        return (start and start.replace(day=1),)

    expected = []
    for key, rows in grouped(case.tables["cost_rows"], month_key).items():
        days = {day(row["chargeperiodstart"]) for row in rows}
        totals = total(rows), total(rows, "billedcost")
        expected.append((*key, len(rows), min(days), max(days), *totals, 1))
    assert_same_rows(case.run("compact_raw_cost"), expected)


def test_compartment_refresh_replay(case):
    table = brute_force.apply_refreshes(
        case.tables["compartments"], case.items, case.times
    )
    columns = [
        "compartment_id",
        "parent_id",
        "name",
        "lifecycle_state",
        "hierarchy_level",
    ]
    columns += ["hierarchy_path", "last_refresh_ts", "times_deleted"]
    expected = [tuple(row[name] for name in columns) for row in table.values()]
    assert_same_rows(case.run("refresh_compartments_replay"), expected)


def test_compartment_refresh_rollback(case):
    def count_total_and_deleted(rows) -> tuple:
        return len(rows), sum(row["lifecycle_state"] == "DELETED" for row in rows)

    before = case.tables["compartments"]
    after = brute_force.apply_refreshes(before, case.items, case.times[-1:]).values()
    item_count = sum(
        brute_force.is_live(i) and i["listed_at"] == case.times[-1] for i in case.items
    )
    failed, succeeded = case.run("refresh_compartments_rollback")

    assert (
        max(run["run_id"] for run in case.tables["refresh_runs"])
        < failed[1]
        < succeeded[1]
    )
    assert (
        failed[2:6] == ("FAILED", item_count, *count_total_and_deleted(before))
        and failed[6]
    )
    assert succeeded[2:] == (
        "SUCCESS",
        item_count,
        *count_total_and_deleted(after),
        None,
    )


@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() - set(sql.list_statement_names()))
)
def test_queries_on_empty_tables_return_only_fixed_rows(spark, extracts, name):
    fixed_row_counts = {
        "deployment_gates": 8,
        "load_rerun_idempotent": 3,
        "refresh_compartments_rollback": 2,
        "report_conversion_errors": 10,
    }
    assert len(
        discover_queries()[name](spark, extracts["empty"]).collect()
    ) == fixed_row_counts.get(name, 0)
