"""Staged loads, change streams and the daily cycle."""

import datetime as dt

import pytest

from tests.helpers import bag
from warestar.plans import daily
from warestar.sources.tables import Warehouse, new_run_root, read_table
from warestar.specs import ENTITIES
from warestar.streaming.change_stream import read_core, read_quarantine
from warestar.streaming.stage_watch import STAGED_SCHEMA


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_streams_account_for_every_insert(spark, raw_dir):
    report = {r.entity: r for r in daily.cleanse_all_streams(spark, raw_dir).collect()}
    assert set(report) == set(ENTITIES)
    for r in report.values():
        assert r.raw_rows == r.core_rows + r.quarantined


def test_rerun_adds_nothing_twice(spark, raw_dir):
    """A second run of the same daily job loads and cleans nothing again."""
    warehouse = Warehouse(new_run_root(spark, "test_rerun"))
    first = daily.daily_entity_job(spark, raw_dir, warehouse, "lineitem")
    core_first = bag(read_core(spark, warehouse, ENTITIES["lineitem"]).collect())
    second = daily.daily_entity_job(spark, raw_dir, warehouse, "lineitem")
    core_second = bag(read_core(spark, warehouse, ENTITIES["lineitem"]).collect())
    assert core_first == core_second
    assert {r.status for r in second.collect()} <= {"skipped", "rejected"}
    loaded = [r for r in first.collect() if r.status == "loaded"]
    assert all(r.rows_loaded > 0 for r in loaded)


def test_quarantine_keeps_raw_text(spark, raw_dir):
    warehouse = Warehouse(new_run_root(spark, "test_quarantine"))
    daily.cleanse_streams(spark, raw_dir, warehouse, ["supplier"])
    for r in read_quarantine(spark, warehouse, ENTITIES["supplier"]).collect():
        value = getattr(r, r.column_name)
        assert value is None or isinstance(value, str)


def test_daily_cycle_serves_counted_customers(spark, tmp_path):
    """A made-up landing folder small enough to count by hand: customers 1 and 2 of
    nation 5 buy, customer 3 of nation 6 buys in a staged file, customer 4 never does,
    and one order has an unknown customer."""
    day = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    given = {"nation": [(5, '"EAST "', 1, None), (6, '"WEST "', 1, None)],
             "customer": [(k, None, None, 5 if k < 3 else 6, None, "1,5", None, None) for k in (1, 2, 3, 4)],
             "orders": [(10 * c, c, '"F"', "9,0", "01.02.96", None, None, 0, None) for c in (1, 2, 3, 9)],
             "lineitem": [(o, 7, 8, n, 1, "5,0", ",1", "0", '"N"', '"O"', *["01.02.96"] * 3, None, None, None)
                          for o, n in ((10, 1), (10, 2), (20, 1), (90, 1))]}
    for name, entity in ENTITIES.items():
        rows = [(*r, f"@stage/{entity.file_name}", day, day, "INSERT") for r in given.get(name, [])]
        spark.createDataFrame(rows, entity.raw_schema).write.parquet(str(tmp_path / f"raw_{name}.parquet"))
    lines = ["header", '30|7|8|1|1|5,0|,1|0|"N"|"O"|01.02.96|01.02.96|01.02.96|||']
    spark.createDataFrame([("@stage/new/h_lineitem.dsv", day, 99, n, line) for n, line in enumerate(lines, 1)],
                          STAGED_SCHEMA).write.parquet(str(tmp_path / "staged_lines.parquet"))
    assert [tuple(r) for r in daily.run_daily_cycle(spark, str(tmp_path)).collect()] == [(2, "EAST"), (1, "WEST"), (0, None)]
