"""Dashboard aggregates over the star schema.

The aggregate runs before the label join: rows are first reduced to one per
nation key, then the nation names are attached.  Exact distinct counts are
planned by Spark as a partial aggregate on (nation, value) followed by a count
per nation, so a nation holding a large share of the rows is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DASHBOARD_VIEW = "customers_by_nation"

# Relative standard deviation asked of the HyperLogLog++ sketch; five of them
# stay inside a 5% error bound.
APPROX_RSD = 0.01


def distinct_per_nation(fact: DataFrame, value: str, out: str, approx: bool = False) -> DataFrame:
    """Distinct non-NULL ``value`` per fact ``n_nationkey``; NULL keys form one group."""
    agg = (F.approx_count_distinct(value, APPROX_RSD) if approx
           else F.count_distinct(F.col(value)))
    return fact.groupBy("n_nationkey").agg(agg.cast("long").alias(out))


def label_with_nation(counts: DataFrame, dim_nation: DataFrame, out: str) -> DataFrame:
    """Attach ``n_name`` from every dim_nation row of the key; NULL without a
    match.  Largest first; order among ties is open."""
    names = dim_nation.select(F.col("n_nationkey").alias("_n_key"), "n_name")
    return (counts.join(names, F.col("n_nationkey") == F.col("_n_key"), "left")
            .select(out, "n_name")
            .orderBy(F.col(out).desc()))


def customers_by_nation(fact: DataFrame, dim_nation: DataFrame, approx: bool = False) -> DataFrame:
    """Buying customers per customer nation with the nation's name."""
    counts = distinct_per_nation(fact, "c_custkey", "customer_number", approx=approx)
    return label_with_nation(counts, dim_nation, "customer_number")


def orders_by_nation(fact: DataFrame, dim_nation: DataFrame) -> DataFrame:
    """Distinct orders with at least one line per customer nation."""
    counts = distinct_per_nation(fact, "l_orderkey", "order_number")
    return label_with_nation(counts, dim_nation, "order_number")


def suppliers_by_customer_nation(fact: DataFrame, dim_nation: DataFrame) -> DataFrame:
    """Distinct suppliers serving the customers of each nation."""
    counts = distinct_per_nation(fact, "l_suppkey", "supplier_number")
    return label_with_nation(counts, dim_nation, "supplier_number")


def customers_by_region(fact: DataFrame, dim_nation: DataFrame) -> DataFrame:
    """Distinct buying customers per region of the customer's nation.

    Fact rows are first reduced to distinct (nation, customer) pairs, then
    mapped to the distinct region keys of their nation (NULL if none), so
    repeated dim_nation rows do not change counts and a nation listed under
    two regions counts in both.
    """
    pairs = fact.select("n_nationkey", "c_custkey").distinct()
    regions = dim_nation.select(F.col("n_nationkey").alias("_n_key"), "n_regionkey").distinct()
    return (pairs.join(regions, F.col("n_nationkey") == F.col("_n_key"), "left")
            .groupBy("n_regionkey")
            .agg(F.count_distinct(F.col("c_custkey")).cast("long").alias("customer_number")))


def register_dashboard(fact: DataFrame, dim_nation: DataFrame,
                       view: str = DASHBOARD_VIEW) -> DataFrame:
    """Register the dashboard as a named view read on demand and return a
    read of it."""
    customers_by_nation(fact, dim_nation).createOrReplaceTempView(view)
    return fact.sparkSession.table(view)
