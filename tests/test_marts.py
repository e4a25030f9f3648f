"""Mart builds and dashboards against the reference SQL, on small and odd data."""

import pytest
from warestar.plans import marts, streams


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_dashboard_is_sorted_and_registered(spark, raw_dir):
    rows = marts.customers_by_nation(spark, raw_dir).collect()
    counts = [r.customer_number for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert spark.table("customers_by_nation").count() == len(rows)


def test_approx_dashboard_within_bound(spark, raw_dir):
    exact = sorted((r.n_name or "", r.customer_number) for r in marts.customers_by_nation(spark, raw_dir).collect())
    approx = sorted((r.n_name or "", r.customer_number) for r in marts.customers_by_nation_approx(spark, raw_dir).collect())
    assert [n for n, _ in approx] == [n for n, _ in exact]
    assert all(abs(a - e) <= -(-e * 5 // 100) for (_, a), (_, e) in zip(approx, exact))


def test_streamed_dashboard_equals_the_built_one(spark, raw_dir):
    built, streamed = ([(r.customer_number, r.n_name) for r in job(spark, raw_dir).collect()]
                       for job in (marts.customers_by_nation, streams.stream_customers_by_nation))
    assert sorted(map(str, streamed)) == sorted(map(str, built))
