"""Streaming jobs: as-of fact, micro-batch fact, stateful dashboard, stage watch."""

import pytest
from warestar.plans import streams
from warestar.plans import marts
from warestar.sources.raw import raw_table_path
from warestar.sources.tables import Warehouse
from warestar.streaming.fact_stream import latest_counts, start_dashboard_counts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_dashboard_counts_survive_a_restart(spark, data_dir, tmp_path):
    raw_dir = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(raw_table_path(raw_dir, "lineitem"))
    parents = streams.written_parents(spark, raw_dir, Warehouse(str(tmp_path / "parents")))
    landed, snapshot = str(tmp_path / "landed"), str(tmp_path / "counts")
    for part in (0, 1):
        lines.where(f"l_linenumber % 2 = {part}").write.mode("append").parquet(landed)
        start_dashboard_counts(spark, [landed], parents, snapshot, str(tmp_path / "checkpoint")).awaitTermination()
    counts = {tuple(r) for r in latest_counts(spark, snapshot).collect() if r["n_nationkey"] is not None}
    fact = marts.first_build_fact(spark, raw_dir).where("n_nationkey is not null")
    assert counts == {tuple(r) for r in fact.selectExpr("n_nationkey", "c_custkey").distinct().groupBy("n_nationkey").agg({"c_custkey": "count"}).collect()}


def test_streamed_dashboard_equals_the_built_one(spark, data_dir):
    raw_dir = f"{data_dir}/sf0.001"
    assert (sorted(map(tuple, streams.stream_customers_by_nation(spark, raw_dir).collect()), key=str)
            == sorted(map(tuple, marts.customers_by_nation(spark, raw_dir).collect()), key=str))


def test_a_batch_writes_only_nations_with_new_customers(spark, data_dir, tmp_path):
    raw_dir = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(raw_table_path(raw_dir, "lineitem"))
    parents = streams.written_parents(spark, raw_dir, Warehouse(str(tmp_path / "parents")))
    fact = marts.first_build_fact(spark, raw_dir).where("n_nationkey is not null").select("l_orderkey", "n_nationkey", "c_custkey")
    late = fact.orderBy("n_nationkey", "c_custkey").first()
    orders = [r[0] for r in fact.where(f"c_custkey = {late['c_custkey']}").select("l_orderkey").distinct().collect()]
    held_back = lines["l_orderkey"].isin(orders)
    landed, counts = str(tmp_path / "landed"), str(tmp_path / "counts")
    # All lines but one customer's; those lines again; the customer's.
    for part in (lines.where(~held_back), lines.where(~held_back), lines.where(held_back)):
        part.write.mode("append").parquet(landed)
        start_dashboard_counts(spark, [landed], parents, counts, str(tmp_path / "checkpoint")).awaitTermination()
    written = spark.read.option("recursiveFileLookup", "true").parquet(counts).collect()
    first = min(r["batch"] for r in written)
    assert [r["n_nationkey"] for r in written if r["batch"] > first] == [late["n_nationkey"]]
