"""Quality and monitoring reports."""

import pytest
from warestar.plans import reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_dashboard_during_refresh_counts_new_fact_rows(spark, raw_dir):
    rows = reports.dashboard_during_refresh(spark, raw_dir).collect()
    counts = [r.customer_number for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_stale_keys_finds_unapplied_changes(spark):
    import datetime as dt

    # Made-up rows: key 100 changed after the mart took its first version,
    # key 102 has a NULL attribute on both sides, key 103 never reached the mart.
    t1, t2 = dt.datetime(2026, 11, 1), dt.datetime(2026, 12, 2)
    dim = spark.createDataFrame([(100, "old"), (101, "same"), (102, None)],
                                "c_custkey long, c_name string")
    core = spark.createDataFrame(
        [(100, "old", t1), (100, "new", t2), (101, "same", t1), (101, "same", t2),
         (102, None, t1), (103, "x", t1)],
        "c_custkey long, c_name string, loaded_at timestamp")
    rows = [tuple(r) for r in reports.stale_keys(dim, core, "c_custkey", ("c_name",)).collect()]
    assert rows == [(100, 1, 1)]
