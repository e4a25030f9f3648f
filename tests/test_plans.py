"""Plan properties: no Python evaluation, pruned scans, and merge NULL rules."""

import pytest

from warestar.operators.cleanse import cleanse
from warestar.operators.dashboard import customers_by_nation
from warestar.operators.joins import unmatched
from warestar.operators.mart import build_table
from warestar.operators.merge import build_mart
from warestar.plans.core import core_tables
from warestar.sources.raw import read_all_raw
from warestar.sources.tables import Warehouse, new_run_root, read_table
from warestar.specs import ENTITIES, MART_TABLES
from warestar.streaming.change_stream import cleanse_batch, read_core, read_quarantine


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def core(spark, sf001):
    return core_tables(spark, sf001)


@pytest.mark.parametrize("table", MART_TABLES)
def test_builds_run_without_python(core, table):
    plan = _plan(build_table(table, core))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_dashboard_prunes_fact_columns(spark, core):
    warehouse = Warehouse(new_run_root(spark, "plan_test"))
    build_mart(spark, core, warehouse, ("fact", "dim_nation"))
    fact = read_table(spark, warehouse.mart("fact"))
    dim = read_table(spark, warehouse.mart("dim_nation"))
    plan = _plan(customers_by_nation(fact, dim))
    assert "EvalPython" not in plan
    # The fact scan reads only the two columns the dashboard needs.
    assert "ReadSchema: struct<c_custkey:bigint,n_nationkey:bigint>" in plan


def test_unmatched_null_keys(spark):
    # Made-up rows: one matching key, one new key, one NULL key.
    source = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, v string")
    target = spark.createDataFrame([(1, "x"), (None, "y")], "k long, v string")
    plain = sorted((r.k or 0, r.v) for r in unmatched(source, target, ["k"]).collect())
    assert plain == [(0, "c"), (2, "b")]
    safe = sorted((r.k or 0, r.v) for r in unmatched(source, target, ["k"], null_safe=True).collect())
    assert safe == [(2, "b")]


def test_cleansing_parses_each_text_once(spark, sf001):
    plan = _plan(cleanse(read_all_raw(spark, sf001)["orders"], ENTITIES["orders"]))
    assert plan.count("RLIKE(o_orderdate") == 1
    assert plan.count("RLIKE(replace(o_totalprice") == 1


def test_stream_batches_are_not_kept(spark, sf001, monkeypatch):
    warehouse, nation = Warehouse(new_run_root(spark, "batch_test")), ENTITIES["nation"]
    batch, kept = read_all_raw(spark, sf001)["nation"], []
    monkeypatch.setattr(type(batch), "persist", lambda rows, *level: kept.append(rows) or rows)
    cleanse_batch(nation, warehouse.core("nation"), warehouse.quarantine("nation"))(batch, 0)
    inserted = batch.where("change_action = 'INSERT'").count()
    assert read_core(spark, warehouse, nation).count() + read_quarantine(spark, warehouse, nation).count() == inserted
    assert not kept
