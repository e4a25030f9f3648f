"""Jobs on changed, deleted and corrected deliveries, against SQL and small tables."""

import datetime as dt

import pytest

from tests.helpers import assert_same_bag, duck
from warestar.operators.versions import repeated, take_back, update_effect, version_history
from warestar.plans import changes
from warestar.plans import changes_sql as C
from warestar.plans.stage import load_folder
from warestar.sources.raw import read_raw
from warestar.sources.tables import Warehouse, new_run_root
from warestar.specs import REGION


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (changes.sales_by_nation_year, C.SALES_BY_NATION_YEAR_SQL),
    (changes.customer_history, C.CUSTOMER_HISTORY_SQL),
    (changes.apply_deletes, C.APPLY_DELETES_SQL),
    (changes.update_changed_dimensions, C.UPDATE_CHANGED_DIMENSIONS_SQL),
    (changes.quarantine_redelivery_check, C.QUARANTINE_REDELIVERY_CHECK_SQL),
])
def test_jobs_match_reference(spark, data_dir, folder, job, sql):
    raw_dir = f"{data_dir}/{folder}"
    assert_same_bag(job(spark, raw_dir), duck(raw_dir), sql)


def test_history_drops_repeats_and_keeps_returns(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    rows = [(1, "a", day[0]), (1, "a", day[1]), (1, "b", day[2]), (1, None, day[2]), (1, "a", day[3]), (2, None, day[4])]
    history = version_history(spark.createDataFrame(rows, "k int, v string, at timestamp"), "k", "at")
    assert sorted(map(tuple, history.collect()), key=str) == sorted([
        (1, "a", day[0], day[2]), (1, "b", day[2], day[3]), (1, "a", day[3], None), (2, None, day[4], None)], key=str)


def test_update_effect_counts_new_and_changed_keys(spark):
    old = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "x")], "k int, v string")
    new = spark.createDataFrame([(1, "b"), (2, None), (3, "X"), (4, "y")], "k int, v string")
    assert tuple(update_effect(old, new, "k").first()) == (1, 1)


def test_each_delete_takes_back_one_copy(spark):
    inserted = spark.createDataFrame([(1, None)] * 25 + [(2, "a"), (3, "a")], "k int, v string")
    deleted = spark.createDataFrame([(1, None)] * 2 + [(2, "a")] * 3 + [(9, "z")], "k int, v string")
    counts = take_back(inserted, deleted)
    assert sorted(map(tuple, counts.collect())) == [(1, None, 25, 2), (2, "a", 1, 3), (9, "z", 0, 1)]
    copies = counts.selectExpr("k", "v", "inserted - deleted AS n")
    assert [tuple(r) for r in repeated(copies, "n", block=10).collect()] == [(1, None)] * 23


def test_folder_of_text_files_loads_once(spark, tmp_path):
    stage = tmp_path / "stage" / "day one+"
    stage.mkdir(parents=True)
    # Made-up deliveries: quotes, blanks and a carriage return are data.
    (stage / "h_region.csv").write_bytes(b'key,name,comment\n1," NORTH ",\n2,S\r,"x"\n')
    (stage / "h_nation.dsv").write_bytes(b"key|name|region|comment\n1|A|1|c\n\n")
    (stage / "notes.txt").write_bytes(b"one\ntwo\n")
    warehouse = Warehouse(new_run_root(spark, "test_folder"))
    report = {r.file_path: tuple(r)[1:] for r in load_folder(spark, str(tmp_path / "stage"), warehouse).collect()}
    assert report == {
        "day one+/h_region.csv": (39, "region", "loaded", 2, 1, 14),
        "day one+/h_nation.dsv": (33, "nation", "rejected", 0, 0, 0),
        "day one+/notes.txt": (8, None, "rejected", 0, 0, 0)}
    assert {r.status for r in load_folder(spark, str(tmp_path / "stage"), warehouse).collect()} == {"skipped", "rejected"}
    rows = read_raw(spark, warehouse.raw("region"), REGION).select("r_regionkey", "r_name", "r_comment").collect()
    assert sorted(map(tuple, rows)) == [(1, '" NORTH "', None), (2, "S\r", '"x"')]


def test_line_numbers_span_blocks(spark, tmp_path):
    from warestar.sources.stage_folder import read_stage_folder

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "long.txt").write_text("".join(f"{k}\n" for k in range(1, 5001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = read_stage_folder(spark, str(tmp_path / "in"), str(tmp_path / "lines")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 5000 and all(str(r.line_no) == r.line for r in lines)
