"""What readers of a warehouse see while runs succeed, fail, die and overlap."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from spendmill.plans.upkeep import compact_logs, find_unused_folders
from spendmill.queries.drills import Stopped
from spendmill.session import TUNING_CONF
from spendmill.sources.folders import Folder
from spendmill.sources.scratch import (
    materialize,
    get_shared_folder,
    short_lived_scratch,
)
from spendmill.sources.warehouse import ConcurrentRunError, Run, Warehouse
from spendmill.tables import (
    COST_ROWS,
    LIVE_DAILY_COST,
    LOAD_FAILURES,
    LOADED_FILES,
    REFRESH_RUNS,
)
from tests.support import (
    NO_COALESCING,
    NOW,
    charge,
    make_df,
    collect_sorted,
    session_settings,
    append_rows,
    write_extract,
)


def names(tables) -> list[str]:
    return [name for (name,) in collect_sorted(tables.read(LOADED_FILES), "filename")]


def add(spark, run: Run, name: str, table=LOADED_FILES) -> None:
    run.append(table, make_df(spark, table, [{"filename": name}]))


def create_daily_cost_df(spark, rows_by_month: dict[int | None, int]):
    rows = [
        {"cost_day": month and date(2025, month, 9), "charge_rows": count}
        for month, count in rows_by_month.items()
    ]
    return make_df(spark, LIVE_DAILY_COST, rows)


def test_the_writes_of_a_run_show_up_together_at_its_end(spark, warehouse):
    with warehouse.run("job") as run:
        add(spark, run, "a")
        add(spark, run, "b", LOAD_FAILURES)
        during = warehouse.view()
        assert collect_sorted(warehouse.runs(), "status") == [("RUNNING",)]

    assert names(during) == [] and during.read(LOAD_FAILURES).isEmpty()
    assert names(warehouse) == ["a"] and warehouse.read(LOAD_FAILURES).count() == 1
    [logged] = warehouse.runs().collect()
    assert logged.status == "SUCCESS" and logged.run_start_ts < logged.run_end_ts


def test_failed_and_killed_runs_change_nothing(spark, warehouse):
    append_rows(warehouse, LOADED_FILES, [{"filename": "a"}])
    for error in (ValueError("x" * 5000), Stopped()):
        with pytest.raises(type(error)), warehouse.run("job") as run:
            run.replace(LOADED_FILES, make_df(spark, LOADED_FILES, [{"filename": "b"}]))
            raise error

    assert names(warehouse) == ["a"]
    logged = warehouse.runs().select("run_id", "status", F.length("error_message"))
    assert collect_sorted(logged) == [
        (1, "SUCCESS", None),
        (2, "FAILED", 4000),
        (3, "RUNNING", None),
    ]


def test_the_log_names_the_cause_of_an_error_in_a_task(spark, warehouse):
    broken = make_df(spark, LOADED_FILES, [{}]).withColumn(
        "filename", F.raise_error("no space")
    )
    with pytest.raises(Exception, match="no space"), warehouse.run("job") as run:
        run.append(LOADED_FILES, broken)
    assert "no space" in warehouse.runs().first().error_message


def test_of_two_overlapping_writers_only_the_first_to_finish_publishes(
    spark, warehouse
):
    with pytest.raises(ConcurrentRunError), warehouse.run("slow") as slow:
        add(spark, slow, "a")
        append_rows(warehouse, LOADED_FILES, [{"filename": "a"}])
    assert names(warehouse) == ["a"]


def test_writers_of_different_tables_may_overlap(spark, warehouse):
    with warehouse.run("slow") as slow:
        add(spark, slow, "a")
        append_rows(warehouse, LOAD_FAILURES, [{}])
    assert names(warehouse) == ["a"]


def test_replacing_parts_leaves_the_other_months_untouched(spark, warehouse):
    with warehouse.run("job") as run:
        run.replace(LIVE_DAILY_COST, create_daily_cost_df(spark, {5: 1, 6: 2, None: 3}))
    may = warehouse.view().paths(LIVE_DAILY_COST, ["2025-05"])
    with warehouse.run("job") as run:
        run.replace_parts(
            LIVE_DAILY_COST, create_daily_cost_df(spark, {6: 4, 7: 5, None: 6})
        )

    assert collect_sorted(warehouse.read(LIVE_DAILY_COST), "charge_rows") == [
        (1,),
        (4,),
        (5,),
        (6,),
    ]
    assert warehouse.view().paths(LIVE_DAILY_COST, ["2025-05"]) == may

    warehouse.publish_view(LIVE_DAILY_COST, "published_totals")
    assert collect_sorted(spark.table("published_totals")) == collect_sorted(
        warehouse.read(LIVE_DAILY_COST)
    )


def test_a_month_is_one_file_however_many_tasks_bring_it_and_is_read_alone(
    spark, warehouse
):
    days = ["2025-05-01", "2025-06-01", "2025-06-31"]
    charges = make_df(
        spark, COST_ROWS, [charge(day=day) for day in days * 64]
    ).repartition(16)
    with session_settings(spark, NO_COALESCING), warehouse.run("job") as run:
        assert len(run.append(COST_ROWS, charges).inputFiles()) == 3

    june = warehouse.view().read(COST_ROWS, ["2025-06"])
    assert len(june.inputFiles()) == 1 and june.count() == 64


def test_a_run_looks_at_few_files_however_long_the_history(
    spark, warehouse, monkeypatch
):
    append_rows(warehouse, LOADED_FILES, [{"filename": "a"}])
    for folder in ("runs", "versions"):
        for first in list(Path(warehouse.root, folder).iterdir()):
            for number in range(2, 5001):
                first.with_name(f"{number:012d}{first.name[12:]}").hardlink_to(first)
    looks = []
    for method in (Folder.exists, Folder.names):

        def noted(folder: Folder, name: str = "", method=method):
            looks.append((method.__name__, name))
            return method(folder, name)

        monkeypatch.setattr(Folder, method.__name__, noted)

    append_rows(Warehouse(spark, warehouse.root), LOADED_FILES, [{"filename": "b"}])

    assert [name for method, name in looks if method == "names"] == [
        "loaded_files/000000005001.1"
    ]
    assert len(looks) < 70 and names(warehouse) == ["a", "b"]


def test_a_name_is_published_once_on_a_store_that_only_hadoop_reaches(spark, tmp_path):
    mounts = spark.sparkContext._jsc.hadoopConfiguration()
    mounts.set("fs.viewfs.mounttable.test.link./tables", tmp_path.as_uri())
    folder = Folder(spark.sparkContext, "viewfs://test/tables/root")

    folder.publish_json("versions/1.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.publish_json("versions/1.json", {"by": "second"})
    assert folder.read_json("versions/1.json") == {
        "by": "first"
    } and folder.names() == ["versions"]


def test_adopted_tables_are_carried_on_until_a_reset(spark, tmp_path):
    old_runs = [{"run_id": 70, "run_start_ts": NOW, "status": "SUCCESS"}]
    extract = write_extract(
        tmp_path, loaded_files=[{"filename": "old"}], refresh_runs=old_runs
    )
    existing = {
        t: [f"{extract}/{t.name}.parquet"] for t in (LOADED_FILES, REFRESH_RUNS)
    }
    warehouse = Warehouse.adopt(spark, str(tmp_path / "warehouse"), existing)

    append_rows(warehouse, LOADED_FILES, [{"filename": "new"}])
    assert names(Warehouse(spark, warehouse.root)) == ["new", "old"]
    assert collect_sorted(warehouse.runs(), "run_id") == [(71,)]

    warehouse.reset()
    assert names(warehouse) == [] and warehouse.runs().isEmpty()
    assert Path(*existing[LOADED_FILES]).exists()


def test_upkeep_compacts_logs_and_names_what_is_unused(warehouse):
    for name in "ab":
        append_rows(warehouse, LOADED_FILES, [{"filename": name}])
    old_folders = [
        str(Path(path).parent) for path in warehouse.view().paths(LOADED_FILES)
    ]
    assert find_unused_folders(warehouse) == []

    compact_logs(warehouse)

    assert (
        names(warehouse) == ["a", "b"]
        and len(warehouse.read(LOADED_FILES).inputFiles()) == 1
    )
    assert find_unused_folders(warehouse) == old_folders


def test_a_run_leaves_the_session_settings_as_they_were(spark, warehouse):
    with warehouse.run("job"):
        assert {key: spark.conf.get(key) for key in TUNING_CONF} == TUNING_CONF
    assert all(spark.conf.get(key, None) is None for key in TUNING_CONF)


def test_scratch_lies_in_the_shared_folder(spark):
    with short_lived_scratch(spark):
        [uri] = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
        file = Path(urlparse(uri).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
