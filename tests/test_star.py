"""A hand-sized star: every merge rule of the refresh, one case at a time.

All rows here are made up for the test; only the keys matter.
"""

import pytest
from pyspark.sql import functions as F

from warestar.operators.dashboard import customers_by_nation, orders_by_nation, suppliers_by_customer_nation
from warestar.operators.merge import Arrivals, build_mart, mart_row_counts, refresh_mart, refresh_table
from warestar.sources.tables import Warehouse, join_path, new_run_root, read_table
from warestar.specs import ENTITIES


def _rows(spark, entity, rows):
    """CORE rows of ``entity`` from dicts; unnamed columns get a filler value."""
    e = ENTITIES[entity]
    fill = {"long": 1, "string": "x"}
    data = []
    for r in rows:
        out = []
        for c in e.columns:
            if c.name in r:
                out.append(r[c.name])
            elif c.rule == "M":
                out.append(1.0)
            elif c.rule == "D":
                out.append(None)
            else:
                out.append(fill[c.raw_type])
        data.append(tuple(out))
    return spark.createDataFrame(data, e.core_schema)


def _core(spark, extra=None):
    base = {
        "region": [{"r_regionkey": 1}],
        "nation": [{"n_nationkey": 10, "n_name": "N10", "n_regionkey": 1},
                   {"n_nationkey": 20, "n_name": "N20", "n_regionkey": 1},
                   {"n_nationkey": 30, "n_name": "N30", "n_regionkey": 9}],
        "customer": [{"c_custkey": 100, "c_nationkey": 10}, {"c_custkey": 101, "c_nationkey": 10},
                     {"c_custkey": 102, "c_nationkey": 20}, {"c_custkey": 103, "c_nationkey": 99},
                     {"c_custkey": 104, "c_nationkey": 30}],
        "orders": [{"o_orderkey": k, "o_custkey": c}
                   for k, c in [(1, 100), (2, 101), (3, 102), (4, 103), (5, 999)]],
        "lineitem": [{"l_orderkey": o, "l_linenumber": n, "l_partkey": p, "l_suppkey": s}
                     for o, n, p, s in [(1, 1, 7, 70), (1, 2, 7, 70), (2, 1, 8, 80),
                                        (3, 1, 7, 70), (4, 1, 7, 70), (5, 1, 7, 70),
                                        (6, 1, 7, 70)]],
        "partsupp": [{"ps_partkey": 7, "ps_suppkey": 70}],
        "part": [{"p_partkey": 7}, {"p_partkey": 8}],
        "supplier": [{"s_suppkey": 70}, {"s_suppkey": 80}],
    }
    for entity, rows in (extra or {}).items():
        base[entity] = base[entity] + rows
    return {e: _rows(spark, e, rows) for e, rows in base.items()}


def _dashboard(spark, warehouse):
    rows = customers_by_nation(read_table(spark, warehouse.mart("fact")),
                               read_table(spark, warehouse.mart("dim_nation"))).collect()
    return sorted((r.customer_number, r.n_name or "") for r in rows)


@pytest.fixture()
def built(spark):
    warehouse = Warehouse(new_run_root(spark, "star"))
    counts = build_mart(spark, _core(spark), warehouse)
    return warehouse, counts


def test_orders_and_suppliers_per_nation(spark, built):
    """Counted by hand: lines without a nation belong to orders 4, 5 and 6."""
    fact, nation = (read_table(spark, built[0].mart(t)) for t in ("fact", "dim_nation"))
    orders = [(r.order_number, r.n_name) for r in orders_by_nation(fact, nation).collect()]
    assert orders == [(3, None), (2, "N10"), (1, "N20")]
    suppliers = {r.n_name: r.supplier_number for r in suppliers_by_customer_nation(fact, nation).collect()}
    assert suppliers == {"N10": 2, "N20": 1, None: 1}


def test_dashboard_while_a_refresh_is_writing(spark, built):
    """The fact table has its new customer 105 already; dim_nation is still the old one."""
    more = {"customer": [{"c_custkey": 105, "c_nationkey": 10}], "orders": [{"o_orderkey": 7, "o_custkey": 105}],
            "lineitem": [{"l_orderkey": 7, "l_linenumber": 1, "l_partkey": 7, "l_suppkey": 70}]}
    refresh_table(spark, "fact", _core(spark, more), built[0])
    assert _dashboard(spark, built[0]) == [(1, ""), (1, "N20"), (3, "N10")]


def test_first_build(spark, built):
    warehouse, counts = built
    assert counts["fact"] == 7 and counts["dim_lineitem"] == 7
    assert _dashboard(spark, warehouse) == [(1, ""), (1, "N20"), (2, "N10")]
    nation = {r.n_nationkey: r.r_name for r in read_table(spark, warehouse.mart("dim_nation")).collect()}
    assert nation[30] is None
    lines = read_table(spark, warehouse.mart("dim_lineitem"))
    assert lines.filter(F.col("ps_availqty").isNull()).count() == 1


@pytest.mark.parametrize("extra,fact,dim_lineitem", [
    ({}, 10, 7),
    ({"lineitem": [{"l_orderkey": 1, "l_linenumber": 3, "l_partkey": 8, "l_suppkey": 80}]}, 11, 7),
    ({"orders": [{"o_orderkey": 6, "o_custkey": 104}]}, 10, 7),
    ({"orders": [{"o_orderkey": 7, "o_custkey": 100}],
      "lineitem": [{"l_orderkey": 7, "l_linenumber": 1, "l_partkey": 7, "l_suppkey": 70},
                   {"l_orderkey": 7, "l_linenumber": 2, "l_partkey": 7, "l_suppkey": 70}]}, 12, 9),
    ({"customer": [{"c_custkey": 100, "c_name": "renamed", "c_nationkey": 10}]}, 10, 7),
    ({"part": [{"p_partkey": 7, "p_retailprice": 999}]}, 10, 7),
])
def test_refresh_cases(spark, built, extra, fact, dim_lineitem):
    warehouse, _ = built
    core = _core(spark, extra)
    refresh_mart(spark, core, warehouse)
    counts = mart_row_counts(spark, warehouse)
    assert counts["fact"] == fact
    assert counts["dim_lineitem"] == dim_lineitem
    if "customer" in extra:
        names = [r.c_name for r in read_table(spark, warehouse.mart("dim_customer"))
                 .filter("c_custkey = 100").collect()]
        assert names == ["x"]
    if "part" in extra:
        assert read_table(spark, warehouse.mart("dim_part")).filter("p_partkey = 7").count() == 2
    if extra.get("orders") == [{"o_orderkey": 6, "o_custkey": 104}]:
        assert (1, "N30") in _dashboard(spark, warehouse)


def test_refresh_from_arrivals_equals_a_full_merge(spark):
    """Late parents, a known order's new line, a customer's second nation and a nation
    that appears; then a refresh with nothing new."""
    more = {"nation": [{"n_nationkey": 99, "n_regionkey": 1}], "customer": [{"c_custkey": 999, "c_nationkey": 77}, {"c_custkey": 100, "c_nationkey": 20}],
            "orders": [{"o_orderkey": 6, "o_custkey": 104}, {"o_orderkey": 7, "o_custkey": 1}],
            "lineitem": [{"l_orderkey": o, "l_linenumber": 3, "l_partkey": 7, "l_suppkey": 70} for o in (1, 7, 7, 8)]}
    before, core = _core(spark), _core(spark, more)
    new = {e: _rows(spark, e, more.get(e, [])) for e in ENTITIES}
    full, by_arrivals = (Warehouse(new_run_root(spark, "star")) for _ in range(2))
    fact_rows = by_arrivals.mart("fact")
    for warehouse in (full, by_arrivals):
        build_mart(spark, before, warehouse)
    for n, arrivals in enumerate((Arrivals(before, new), Arrivals(core, {e: df.limit(0) for e, df in new.items()}))):
        refresh_mart(spark, core, full)
        refresh_mart(spark, core, by_arrivals, batch_name=f"refresh-{n}", arrivals=Arrivals(arrivals.before, arrivals.new, fact_rows))
        fact_rows = join_path(by_arrivals.mart("fact"), f"refresh-{n}")
        for table in ("fact", "dim_nation", "dim_orders", "dim_customer", "dim_lineitem", "dim_part"):
            want, got = (sorted(map(str, read_table(spark, w.mart(table)).collect())) for w in (full, by_arrivals))
            assert got == want, table
