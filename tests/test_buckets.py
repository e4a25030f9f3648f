"""Tables in buckets: same merges as plain tables, without a shuffle of the target."""

import pytest

from tests.helpers import bag
from warestar.sources.buckets import create_buckets, merge_into_buckets, new_rows, open_buckets
from warestar.sources.tables import read_table

ROWS = "a long, b string, amount double"


def test_merge_appends_absent_and_null_keys(spark, tmp_path):
    path = str(tmp_path / "table")
    create_buckets(spark.createDataFrame([(1, "x", 1.0), (1, "x", 2.0), (2, None, 3.0)], ROWS), path, ["a", "b"], 3)
    # Column order differs; a key new to the table comes with all its rows.
    source = spark.createDataFrame([(1, "x", 9.0), (1, "y", 4.0), (1, "y", 4.0), (2, None, 5.0)], ROWS).select("amount", "b", "a")
    merge_into_buckets(source, path)
    merge_into_buckets(source, path)
    want = [(1, "x", 1.0), (1, "x", 2.0), (2, None, 3.0), (1, "y", 4.0), (1, "y", 4.0), (2, None, 5.0), (2, None, 5.0)]
    name, _ = open_buckets(spark, path)
    assert bag(spark.table(name).collect()) == bag(want)
    assert bag(read_table(spark, path).select("a", "b", "amount").collect()) == bag(want)


def test_only_the_source_of_a_merge_is_shuffled(spark, tmp_path):
    path = str(tmp_path / "table")
    create_buckets(spark.range(1000).selectExpr("id as a", "string(id) as b", "double(id) as amount"), path, ["a", "b"], 16)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        source = spark.range(500, 1500).selectExpr("id as a", "string(id) as b", "double(id) as amount")
        rows = new_rows(source, path)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_interrupted_creation_leaves_no_table_and_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(10).selectExpr("id as a")
    with pytest.raises(Exception):
        create_buckets(rows.selectExpr("if(a = 7, raise_error('stopped'), a) as a"), path, ["a"], 2)
    assert not (tmp_path / "table").exists()
    create_buckets(rows, path, ["a"], 2)
    assert read_table(spark, path).count() == 10
    with pytest.raises(FileExistsError):
        create_buckets(rows, path, ["a"], 2)


def test_empty_tables(spark, tmp_path):
    path, none = str(tmp_path / "table"), spark.createDataFrame([], ROWS)
    create_buckets(none, path, ["a"], 2)
    merge_into_buckets(none, path)
    merge_into_buckets(spark.createDataFrame([(1, "x", 1.0)], ROWS), path)
    name, keys = open_buckets(spark, path)
    assert keys == ["a"] and spark.table(name).count() == 1
