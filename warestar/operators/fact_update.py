"""Bringing a fact table up to date by the order keys that a delivery touched.

This fact table has one row per line, resolved against the newest version of its
order, customer and nation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warestar.operators.mart import FACT_COLUMNS, build_fact
from warestar.operators.versions import newest_rows
from warestar.specs import ENTITIES

PARENTS = ("orders", "customer", "nation")


def _newest(core: dict[str, DataFrame], name: str) -> DataFrame:
    entity = ENTITIES[name]
    return newest_rows(core[name].select(*entity.column_names, "src_modified"), entity.keys, "src_modified")


def resolved_fact(core: dict[str, DataFrame]) -> DataFrame:
    """One fact row per line item; CORE rows carry ``src_modified``."""
    return build_fact(core["lineitem"], *[_newest(core, n) for n in PARENTS])


def touched_orders(changed: dict[str, DataFrame], core: dict[str, DataFrame], nations_before: DataFrame) -> DataFrame:
    """Keys of the orders whose fact rows may differ after a delivery.

    ``changed`` has the rows that came or went, ``core`` the rows after it.  An
    order is touched through its lines, its own row, its customer's row, or a
    nation that appeared or disappeared; a nation's other changes don't show in
    the fact table.
    """
    before, after = nations_before.select("n_nationkey"), core["nation"].select("n_nationkey")
    nations = before.subtract(after).union(after.subtract(before))
    customers = changed["customer"].select("c_custkey").union(
        core["customer"].join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left_semi").select("c_custkey"))
    orders = core["orders"].join(customers.distinct(), F.col("o_custkey") == F.col("c_custkey"), "left_semi")
    return reduce(DataFrame.union, [
        changed["lineitem"].select(F.col("l_orderkey").alias("touched")),
        changed["orders"].select("o_orderkey"), orders.select("o_orderkey")]).distinct()


def refreshed_fact(fact: DataFrame, core: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
    """The fact table with the rows of touched orders resolved anew; the others are
    copied as they are."""
    orders = core["orders"].join(touched, F.col("o_orderkey") == F.col("touched"), "left_semi")
    buyers = orders.select(F.col("o_custkey").alias("_buyer")).distinct()
    parts = {"lineitem": core["lineitem"].join(touched, F.col("l_orderkey") == F.col("touched"), "left_semi"),
             "orders": orders, "customer": core["customer"].join(buyers, F.col("c_custkey") == F.col("_buyer"), "left_semi"),
             "nation": core["nation"]}
    return fact.join(touched, F.col("l_orderkey") == F.col("touched"), "left_anti").unionByName(resolved_fact(parts))


def changed_fact_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per order key, the rows of ``old`` beyond their copies in ``new`` and the
    converse, for keys with any.  NULLs are equal."""
    copies = (old.select(*FACT_COLUMNS, F.lit(1).alias("_change"))
              .unionByName(new.select(*FACT_COLUMNS, F.lit(-1).alias("_change")))
              .groupBy(*FACT_COLUMNS).agg(F.sum("_change").alias("_change")).where("_change != 0"))
    return copies.groupBy("l_orderkey").agg(
        F.sum(F.greatest("_change", F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(-F.col("_change"), F.lit(0))).alias("rows_added"))
