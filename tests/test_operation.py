"""Test a deployment end to end, from setup to scheduled cycle, on synthetic reports and listings."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendmill import cli
from spendmill.plans.cycle import run_cycle
from spendmill.plans.deploy import deploy
from spendmill.queries import discover_queries
from spendmill.settings import COMPARTMENT_JOB, DAILY_COST_JOB, LOAD_JOB
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import COMPARTMENT_LISTINGS, COST_ROWS, DAILY_COST, REPORT_FILES
from tests.support import (
    NOW,
    ROOT,
    TENANCY,
    charge,
    make_df,
    hours_ago,
    make_listing_item,
    make_file_entry,
    record,
    report,
    collect_sorted,
    append_rows,
    write_extract,
    write_folder,
)


def make_report_file(name: str, cost: int, hours: int = 1) -> dict:
    return make_file_entry(
        name, report(record(**charge(cost, compartmentid="a"))), hours_ago(hours)
    )


class CliDeployment:
    """A test deployment operated only through the CLI."""

    def __init__(self, spark, folder: Path):
        self._spark = spark
        self._folder = folder
        self._outputs = 0

    def init(self, *options: str) -> None:
        input_args = [
            f"--{name}={self._folder / name}" for name in ("reports", "listings")
        ]
        tenancy_args = [f"--root-id={ROOT}", "--region=west"]
        self.run("init", *input_args, *tenancy_args, "--listing-format=json", *options)

    def land(self, files: list[dict], items: list[dict]) -> None:
        write_folder(self._folder / "reports", files)
        json_lines = "\n".join(
            json.dumps(row, default="{:%FT%T.000Z}".format) for row in items
        )
        page = make_file_entry(
            f"{items[0]['listed_at']:%H}/page.json", json_lines.encode()
        )
        write_folder(self._folder / "listings", [page])

    def run(self, command: str, *args: str) -> None:
        cli.main([command, str(self._folder / "tables"), *args], self._spark)

    def result(self, command: str, *args: str) -> list[dict]:
        self._outputs += 1
        output_path = self._folder / f"output{self._outputs}"
        self.run(command, *args, f"--output={output_path}")
        return pq.read_table(output_path).to_pylist()


@pytest.fixture
def site(spark, tmp_path) -> CliDeployment:
    return CliDeployment(spark, tmp_path)


def test_end_to_end_from_setup_to_dashboard(spark, site):
    now_arg = f"--now={NOW}"
    cost_by_path_sql = "SELECT compartmentpath, sum(daily_effectivecost) AS cost FROM daily_cost GROUP BY 1"
    site.init()
    site.land(
        [make_report_file("1.csv.gz", 1), make_report_file("2.csv.gz", 2, hours=99)],
        [make_listing_item("a")],
    )

    site.run("deploy", now_arg)
    assert site.result("sql", cost_by_path_sql) == [
        {"compartmentpath": "TENANCY_ROOT / A", "cost": 3}
    ]
    assert site.result("query", "final_sanity_check")[0]["jobs_enabled"]

    site.land(
        [make_report_file("3.csv.gz", 4)],
        [make_listing_item("a", name="B", listed_at=hours_ago(-1))],
    )
    site.run("switch", "off", DAILY_COST_JOB)
    site.run("cycle", now_arg)
    assert site.result("query", "daily_cost_freshness")[0]["staleness"] == "STALE"
    assert (
        site.result("query", "daily_cost_reconciliation")[0]["effectivecost_gap"] == 4
    )

    site.run("refresh-daily-cost", "--merge", "--view=dashboard_cost")
    assert collect_sorted(
        spark.table("dashboard_cost"), "compartmentpath", "daily_effectivecost"
    ) == [("TENANCY_ROOT / B", 7)]
    assert site.result("query", "daily_cost_freshness")[0]["staleness"] == "FRESH"
    assert {job["last_status"] for job in site.result("query", "job_health")} == {
        "SUCCEEDED"
    }
    assert len(site.result("query", "recent_refresh_runs")) == 2


def test_cycle_refreshes_published_view_and_applies_validation_options(
    spark, site, capsys
):
    def read_view() -> list[tuple]:
        return collect_sorted(
            spark.table("named_cost"), "compartmentpath", "daily_effectivecost"
        )

    cycle_args = ["cycle", f"--now={NOW}", "--merge", "--strict", "--min-items=2"]
    site.init()
    site.run("publish", "named_cost")
    assert read_view() == []
    for cost in (1, 2):
        site.land(
            [make_report_file(f"{cost}.csv.gz", cost)],
            [make_listing_item("a"), make_listing_item("b")],
        )
        site.run(*cycle_args)
    assert read_view() == [("TENANCY_ROOT / A", 3)]

    invalid_date_file = make_file_entry(
        "3.csv.gz", report(record(**charge(4, day="no date")))
    )
    site.land([invalid_date_file], [make_listing_item("b", listed_at=hours_ago(-1))])
    with pytest.raises(ExceptionGroup, match=f"{COMPARTMENT_JOB}, {DAILY_COST_JOB}"):
        site.run(*cycle_args)
    site.run("upkeep")

    unused_folders = capsys.readouterr().out.split()
    assert any("daily_cost" in folder for folder in unused_folders)
    assert not any(
        f in file
        for f in unused_folders
        for file in spark.table("named_cost").inputFiles()
    )
    assert read_view() == [("TENANCY_ROOT / A", 3)]


def test_failed_quality_gate_aborts_deployment_before_backfill(site):
    site.init()
    site.land(
        [make_report_file("1.csv.gz", 1), make_report_file("2.csv.gz", 2, hours=99)],
        [make_listing_item("b")],
    )
    with pytest.raises(SystemExit, match="test_load: 1 of 1 rows"):
        site.run("deploy", f"--now={NOW}", "--allowed-percent=50")
    [counts] = site.result("query", "final_sanity_check")
    assert counts["target_rows"] == 1 and not counts["jobs_enabled"]


def test_refresh_reads_only_required_listing_partitions(site, tmp_path):
    def write_listing(hour: int, page: str) -> None:
        name = f"listed_at=2025-07-01T{hour:02d}%3A00/page.json"
        write_folder(tmp_path / "listings", [make_file_entry(name, page.encode())])

    site.init()
    page = json.dumps(make_listing_item("a") | {"listed_at": None})
    write_listing(1, "broken on purpose")
    write_listing(2, page)
    site.run("refresh-compartments")
    write_listing(2, "broken on purpose")
    for hour in (3, 4):
        write_listing(hour, page)
    site.run("refresh-compartments", "--catch-up")

    assert [
        run["rows_loaded"] for run in site.result("query", "recent_refresh_runs")
    ] == [1] * 3


def test_killed_load_appears_in_unfinished_runs(spark, site, tmp_path):
    site.init()
    Warehouse(spark, str(tmp_path / "tables")).log.open(LOAD_JOB)
    [run] = site.result("query", "unfinished_runs")
    assert (run["job_name"], run["state"]) == (LOAD_JOB, "RUNNING")


def test_extract_requires_tenancy_root_id(spark, extracts, monkeypatch):
    monkeypatch.delenv("SPENDMILL_EXTRACT_ROOT_ID")
    with pytest.raises(LookupError, match="rootId"):
        discover_queries()["tree_report"](spark, extracts["empty"])


def test_individual_jobs_run_on_adopted_tables(site, tmp_path, capsys):
    existing_extract = write_extract(tmp_path, loaded_files=[{"filename": "1.csv.gz"}])
    site.init(f"--adopt=loaded_files={existing_extract}/loaded_files.parquet")
    files = [
        make_report_file("1.csv.gz", 1),
        make_report_file("2.csv.gz", 2),
        make_file_entry("3.csv.gz", b"broken"),
    ]
    site.land(files, [make_listing_item("a")])

    site.run("load", f"--now={NOW}")
    assert "loaded 1 files, 1 failed; added 1 rows" in capsys.readouterr().out
    assert site.result("retry", f"--now={NOW}")[0]["outcome"] == "FAILED"
    assert site.result("quarantine") == []

    site.run("refresh-compartments", "--catch-up")
    site.run("query", "tree_report")
    assert "TENANCY_ROOT / A" in capsys.readouterr().out

    site.run("upkeep")
    assert "loaded_files" in capsys.readouterr().out
    assert site.result("query", "files_not_loaded")[0]["files_not_loaded"] == 1


def test_streams_run_from_cli(site, tmp_path):
    source_dir = write_extract(
        tmp_path, cost_rows=[charge(compartmentid=name) for name in "ab"]
    )
    site.init()
    site.land([make_report_file("1.csv.gz", 1)], [make_listing_item("a")])

    site.run("stream", "reports")
    site.run("stream", "listings")
    site.run("watch", "unknown_compartments", f"{source_dir}/cost_rows.parquet")

    [unknown] = site.result("sql", "TABLE unknown_compartments")
    assert unknown["compartmentid"] == "b"
    assert [run["status"] for run in site.result("sql", "TABLE runs")] == [
        "SUCCESS"
    ] * 3


def test_watch_can_start_before_source_data_exists(site, tmp_path):
    watch_args = "distinct_charges", f"{tmp_path}/cost_rows.parquet"
    site.init()
    site.run("watch", *watch_args)

    charges = [charge(referencenumber="1"), charge(referencenumber=None)]
    write_extract(tmp_path, cost_rows=charges * 2)
    site.run("watch", *watch_args)
    deduplicated_rows = site.result(
        "sql", "SELECT referencenumber FROM distinct_charges"
    )
    assert sorted(row["referencenumber"] or "" for row in deduplicated_rows) == [
        "",
        "",
        "1",
    ]


@pytest.mark.parametrize("tables", [["load_failures"], ["load_failures", "cost_rows"]])
def test_extract_can_be_queried_with_or_without_raw_cost(
    spark, extracts, tmp_path, tables
):
    for table in tables:
        (tmp_path / f"{table}.parquet").symlink_to(
            f"{extracts['sample']}/{table}.parquet"
        )
    cli.main(
        ["query", str(tmp_path), "failed_loads", f"--output={tmp_path / 'output'}"],
        spark,
    )
    assert pq.read_table(tmp_path / "output").num_rows


def test_cli_help_and_docs_list_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )

    assert discover_queries().keys() <= set(capsys.readouterr().out.split())
    assert discover_queries().keys() == set(
        re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)
    )


def test_cycle_continues_after_job_failure(spark, warehouse, tmp_path):
    append_rows(warehouse, COST_ROWS, [charge(compartmentid="a")])
    listing_df = make_df(spark, COMPARTMENT_LISTINGS, [make_listing_item("a")])

    with pytest.raises(ExceptionGroup, match=LOAD_JOB):
        run_cycle(warehouse, str(tmp_path / "absent"), listing_df, TENANCY)

    statuses = dict(collect_sorted(warehouse.runs(), "job_name", "status"))
    assert (statuses[LOAD_JOB], statuses[COMPARTMENT_JOB]) == ("FAILED", "SUCCESS")
    assert collect_sorted(warehouse.read(DAILY_COST), "compartmentpath") == [
        ("TENANCY_ROOT / A",)
    ]


def test_deployment_resets_tables_and_can_abort_after_test_load(spark, warehouse):
    append_rows(warehouse, COST_ROWS, [charge(100)])
    files = [make_report_file("1.csv.gz", 1), make_report_file("2.csv.gz", 2, hours=99)]
    inputs = make_df(spark, REPORT_FILES, files), make_df(
        spark, COMPARTMENT_LISTINGS, [make_listing_item("b")]
    )

    def validate_coverage(_phase: str, metrics: dict) -> None:
        if metrics.get("coverage") == 0:
            raise ValueError("no charge has a known compartment")

    with pytest.raises(ValueError, match="known compartment"):
        deploy(warehouse, *inputs, TENANCY, NOW, check=validate_coverage)
    assert collect_sorted(warehouse.read(COST_ROWS), "effectivecost") == [(1,)]
