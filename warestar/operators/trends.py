"""Reports that follow buyers, segments and suppliers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warestar.operators.mart import order_parents
from warestar.operators.versions import newest_rows, version_history
from warestar.sources.raw import utc_date

#: Base-two logarithm of a sketch's cells: merged counts are off by about 0.8 %.
SKETCH_SIZE = 14


def daily_buyers(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """One sketch of the buying customers per nation and day on which lines were
    loaded (``load_date``, by UTC).

    Lines are first reduced to one per order and day, and sketches are filled before
    the shuffle, so a nation with a large share of the sales is no hot key.
    """
    sold = lineitem.select("l_orderkey", utc_date(F.col("loaded_at")).alias("load_date")).distinct()
    buyers = sold.join(order_parents(orders, customer, nation), F.col("l_orderkey") == F.col("o_orderkey"), "left")
    return buyers.groupBy("load_date", "n_nationkey").agg(F.hll_sketch_agg("c_custkey", SKETCH_SIZE).alias("buyers"))


def trailing_buyers(sketches: DataFrame, days: int) -> DataFrame:
    """About how many different customers bought in the ``days`` up to each load
    date, per nation, from the daily sketches alone."""
    dates = sketches.select(F.col("load_date").alias("_date")).distinct()
    counted_on = F.explode(F.sequence("load_date", F.date_add("load_date", days - 1)))
    spread = sketches.select(counted_on.alias("as_of"), "n_nationkey", "buyers")
    return (spread.join(dates, F.col("as_of") == F.col("_date"), "left_semi")
            .groupBy(F.col("as_of").alias("load_date"), "n_nationkey")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customer_number")))


def _revenue():
    return F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")


def sales_by_segment(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Orders, lines and revenue per market segment that the customer had when the
    order was first loaded; NULL if the order or its customer was not known then.

    ``orders`` and ``customer`` have every version with its ``loaded_at``.
    """
    first = newest_rows(orders.withColumn("_early", -F.unix_micros("loaded_at")), ["o_orderkey"], "_early")
    history = version_history(customer, "c_custkey", "loaded_at")
    held = ((F.col("o_custkey") == F.col("c_custkey")) & (F.col("valid_from") <= F.col("loaded_at"))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("loaded_at"))))
    segments = first.join(history, held).select("o_orderkey", "c_mktsegment")
    per_order = lineitem.groupBy("l_orderkey").agg(F.count("*").alias("lines"), _revenue())
    return (per_order.join(segments, F.col("l_orderkey") == F.col("o_orderkey"), "left").groupBy("c_mktsegment")
            .agg(F.count("*").alias("orders"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))


def supplier_scores(lineitem: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Per supplier: lines, late and returned ones, revenue, and the supply cost by
    the newest offer for each part.

    Lines are summed per part and supplier before the offers are joined, so a supplier
    with very many lines is spread over its parts.  ``partsupp`` has its ``loaded_at``.
    """
    offers = newest_rows(partsupp, ["ps_partkey", "ps_suppkey"], "loaded_at")
    per_part = lineitem.groupBy("l_suppkey", "l_partkey").agg(
        F.count("*").alias("lines"), F.count_if(F.col("l_receiptdate") > F.col("l_commitdate")).alias("late_lines"),
        F.count_if(F.col("l_returnflag") == "R").alias("returned_lines"), _revenue(), F.sum("l_quantity").alias("quantity"))
    same = (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey"))
    known = F.col("ps_partkey").isNotNull()
    return per_part.join(offers, same, "left").groupBy("l_suppkey").agg(
        *[F.sum(c).alias(c) for c in ("lines", "late_lines", "returned_lines", "revenue")],
        F.coalesce(F.sum(F.col("ps_supplycost") * F.col("quantity")), F.lit(0.0)).alias("supply_cost"),
        F.sum(F.when(known, 0).otherwise(F.col("lines"))).alias("lines_without_offer"))
