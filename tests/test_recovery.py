"""Streams deliver every row, and jobs recover from interrupted writes.

Files and lines here are made up for the test.
"""

import datetime as dt
import os
import shutil
import time

import pytest

from warestar.plans import changes, daily
from warestar.sources import ledger
from warestar.sources.ledger import read_ledger
from warestar.sources.tables import Warehouse, new_run_root, newest_version, publish_version, read_table, subfolders
from warestar.specs import ENTITIES, MART_TABLES
from warestar.streaming.change_stream import drain, read_core, read_quarantine
from warestar.streaming.stage_watch import STAGED_SCHEMA, start_stage_watch, watch_batch, watch_status

REGION = ENTITIES["region"]
DAY = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)


def _raw_file(spark, folder, key, age_days=0):
    """A RAW region file, dated in the past if wanted."""
    row = (key, '"NAME"', '"text. "', "f", DAY, DAY, "INSERT")
    spark.createDataFrame([row], REGION.raw_schema).coalesce(1).write.mode("append").parquet(folder)
    if age_days:
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (time.time() - age_days * 86_400,) * 2)


def test_change_stream_takes_old_and_nested_files(spark, tmp_path):
    raw, warehouse = str(tmp_path / "raw"), Warehouse(str(tmp_path / "warehouse"))
    _raw_file(spark, raw, 1)
    drain(spark, {"region": [raw]}, warehouse, ["region"])
    _raw_file(spark, str(tmp_path / "copy"), 2, age_days=400)
    for name in os.listdir(tmp_path / "copy"):
        if name.endswith(".parquet"):
            shutil.copy2(tmp_path / "copy" / name, raw)
    _raw_file(spark, os.path.join(raw, "watch-batch-000000000001"), 3)
    drain(spark, {"region": [raw]}, warehouse, ["region"])
    assert sorted(r.r_regionkey for r in read_core(spark, warehouse, REGION).collect()) == [1, 2, 3]
    assert read_quarantine(spark, warehouse, REGION).count() == 0


def _stage_file(spark, folder, lines, size, path="@stage/d1/h_region.csv"):
    rows = [(path, DAY, size, n, line) for n, line in lines]
    spark.createDataFrame(rows, STAGED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_watch_loads_a_version_whole_or_not_at_all(spark, tmp_path):
    stage, warehouse = str(tmp_path / "stage"), Warehouse(str(tmp_path / "warehouse"))
    good = [(1, "key,name,comment"), (2, '1,"A","a. "'), (3, '9000000000000000001,"B","b. "'), (4, '3,"C","c. "')]
    bad = good[:3] + [(4, "3,too,many,fields")]

    def watch():
        start_stage_watch(spark, stage, warehouse).awaitTermination()
        return sorted((r.file_path, r.status, r.rows_loaded) for r in watch_status(spark, warehouse).collect())

    size = sum(len(line) + 1 for _, line in good)
    _stage_file(spark, stage, good[:2], size)
    assert watch() == []
    _stage_file(spark, stage, good[2:], size)
    broken = sum(len(line) + 1 for _, line in bad)
    _stage_file(spark, stage, bad[:3], broken, "@stage/d2/h_region.csv")
    _stage_file(spark, stage, bad[3:], broken, "@stage/d2/h_region.csv")
    want = [("@stage/d1/h_region.csv", "loaded", 3), ("@stage/d2/h_region.csv", "rejected", 0)]
    assert watch() == want and watch() == want
    assert sorted(r.r_regionkey for r in read_table(spark, warehouse.raw("region")).collect()) == [1, 3, 9000000000000000001]


def test_watch_takes_a_backlog_of_small_files_as_one_load(spark, tmp_path):
    stage, warehouse = str(tmp_path / "stage"), Warehouse(str(tmp_path / "warehouse"))
    for day in range(3):
        _stage_file(spark, stage, [(1, "key,name,comment"), (2, '1,"A","a. "')], 28, f"@stage/d{day}/h_region.csv")
    start_stage_watch(spark, stage, warehouse).awaitTermination()
    assert [r.status for r in watch_status(spark, warehouse).collect()] == ["loaded"] * 3
    assert len(subfolders(spark, warehouse.path("loads"))) == 1


def test_cycle_recovers_from_an_interrupted_first_build(spark, sf001):
    warehouse = Warehouse(new_run_root(spark, "interrupted"))
    daily.daily_cycle(spark, sf001, warehouse)
    sizes = {t: read_table(spark, warehouse.mart(t)).count() for t in MART_TABLES}
    for name in MART_TABLES:
        if name not in ("dim_nation", "fact"):
            shutil.rmtree(warehouse.mart(name))
    os.remove(os.path.join(warehouse.mart("fact"), "_SUCCESS"))
    daily.daily_cycle(spark, sf001, warehouse)
    again = {t: read_table(spark, warehouse.mart(t)).count() for t in MART_TABLES}
    assert again == sizes


def test_replayed_watch_batch_loads_nothing_twice(spark, tmp_path):
    """Also when the loaded rows were cleansed before the replay."""
    stage, warehouse = str(tmp_path / "stage"), Warehouse(str(tmp_path / "warehouse"))
    lines = [(1, "key,name,comment"), (2, '1,"A","a. "'), (3, '2,"B","b. "')]
    _stage_file(spark, stage, lines, sum(len(line) + 1 for _, line in lines))
    batch = spark.read.schema(STAGED_SCHEMA).parquet(stage)
    for _ in range(2):
        watch_batch(spark, warehouse)(batch, 0)
        drain(spark, {"region": [warehouse.raw("region")]}, warehouse, ["region"])
    watch_batch(spark, warehouse)(batch, 1)
    drain(spark, {"region": [warehouse.raw("region")]}, warehouse, ["region"])
    assert sorted(r.r_regionkey for r in read_core(spark, warehouse, REGION).collect()) == [1, 2]
    assert read_table(spark, warehouse.raw("region")).count() == 2
    assert [(r.origin, r.insert_rows) for r in read_ledger(spark, warehouse).collect()] == [("watch", 2)]


def test_interrupted_load_goes_on(spark, tmp_path, monkeypatch):
    """A load that stops between two entities is completed under its name, and no
    half-written folder is ever read."""
    warehouse = Warehouse(str(tmp_path / "warehouse"))
    staged = spark.createDataFrame(
        [(f"@stage/d1/{name}", DAY, 99, n, line) for name, own in
         (("h_region.csv", '1,"A","a. "'), ("h_nation.dsv", '1|"N"|1|"n. "')) for n, line in ((1, "header"), (2, own))], STAGED_SCHEMA)
    real = ledger.publish

    def fails(spark, path, write):
        if "nation" in path:
            write(os.path.join(os.path.dirname(path), "_" + os.path.basename(path)))
            raise OSError("stopped")
        return real(spark, path, write)

    monkeypatch.setattr(ledger, "publish", fails)
    with pytest.raises(OSError):
        ledger.load_new_versions(spark, staged, warehouse, "one")
    assert [r.entity for r in read_ledger(spark, warehouse).collect()] == ["region"]
    assert read_table(spark, os.path.dirname(warehouse.raw("nation")), ENTITIES["nation"].raw_schema).where("n_nationkey is not null").count() == 0
    monkeypatch.setattr(ledger, "publish", real)
    for load in ("one", "two"):
        status = ledger.load_new_versions(spark, staged, warehouse, load)
        assert {r.status for r in status.collect()} == ({"loaded"} if load == "one" else {"skipped"})
    assert all(read_table(spark, warehouse.raw(n)).count() == 1 for n in ("region", "nation"))


def test_versions_switch_at_once_and_survive_an_interruption(spark, tmp_path):
    path = str(tmp_path / "tables")

    def tables(n, stop=False):
        def write(folder):
            spark.range(n).write.mode("overwrite").parquet(f"{folder}/a")
            if stop:
                raise OSError("stopped")
            spark.range(n).write.mode("overwrite").parquet(f"{folder}/b")
        return write

    assert newest_version(spark, path) is None
    first = publish_version(spark, path, tables(1))
    with pytest.raises(OSError):
        publish_version(spark, path, tables(5, stop=True))
    assert newest_version(spark, path) == first
    second = publish_version(spark, path, tables(2))
    assert newest_version(spark, path) == second
    assert [read_table(spark, f"{v}/{t}").count() for v in (first, second) for t in "ab"] == [1, 1, 2, 2]


def test_delivery_loads_once(spark, sf001):
    warehouse = Warehouse(new_run_root(spark, "delivery"))
    staged = changes.redelivered(spark, sf001)
    assert changes.load_delivery(spark, staged, sf001, warehouse, ["region", "customer"])
    count = lambda: (read_table(spark, warehouse.raw("customer")).count(), read_table(spark, warehouse.core("customer")).count())
    once = count()
    assert changes.load_delivery(spark, staged, sf001, warehouse, ["region", "customer"]) == {}
    assert count() == once and once[0] > 0
