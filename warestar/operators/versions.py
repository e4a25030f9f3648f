"""Versions of a key: the newest one, its history, and what an update changes.

CORE keeps every delivered version of a key.  Of versions that arrived at the
same time the greatest row counts, comparing columns in order (text by code
point, NULL lowest), so that results do not depend on the order of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_digest(rows: DataFrame) -> Column:
    """Half a SHA-256 of a whole row, equal for equal rows (NULLs too), to group wide
    rows by."""
    # Adding zero makes -0.0 and 0.0 the same text.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in rows.dtypes]
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*values)), 256), 1, 32))


def newest_rows(rows: DataFrame, keys: list[str] | tuple[str, ...], arrived: str) -> DataFrame:
    """One row per key: the version with the latest ``arrived``.

    An aggregate with partial results per input partition, so a key that is
    delivered very often is reduced before the shuffle.
    """
    columns = [c for c in rows.columns if c != arrived]
    newest = F.max(F.struct(arrived, *columns)).alias("_newest")
    return (rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(newest)
            .select(*[F.col(f"_newest.{c}").alias(c) for c in columns]))


def version_history(rows: DataFrame, key: str, arrived: str) -> DataFrame:
    """Every version of ``key`` with the period ``valid_from`` to ``valid_to`` in
    which it held; the last one has no end.

    A version equal to the one before it is dropped; a return to earlier values
    is a new version.  Versions are reduced to one per key and arrival time
    first, so a window holds at most as many rows as there were loads.
    """
    columns = [c for c in rows.columns if c != arrived]
    by_time = Window.partitionBy(key).orderBy("valid_from")
    versions = (newest_rows(rows.withColumn("valid_from", F.col(arrived)), [key, "valid_from"], arrived)
                .withColumn("_version", F.struct(*columns)))
    changed = (versions.withColumn("_before", F.lag("_version").over(by_time))
               .filter(~F.col("_version").eqNullSafe(F.col("_before"))))
    return changed.select(*columns, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def update_effect(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row with ``added_keys`` (in ``new`` only) and ``changed_keys`` (in both,
    but no old row equals the new one; NULLs are equal)."""
    columns = new.columns
    tagged = (old.select(*columns, F.lit(True).alias("_old"), F.lit(False).alias("_new"))
              .unionByName(new.select(*columns, F.lit(False).alias("_old"), F.lit(True).alias("_new"))))
    per_row = tagged.groupBy(*columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    per_key = per_row.groupBy(key).agg(
        F.max("_old").alias("known"), F.max("_new").alias("present"),
        F.max(F.col("_old") & F.col("_new")).alias("same"))
    return per_key.agg(
        F.count_if(F.col("present") & ~F.col("known")).alias("added_keys"),
        F.count_if(F.col("present") & F.col("known") & ~F.col("same")).alias("changed_keys"))


def sales_by_nation_and_year(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                             nation: DataFrame) -> DataFrame:
    """Orders, lines, quantity and revenue per customer nation and order year.

    ``orders``, ``customer`` and ``nation`` have one row per key.  Lines are
    summed per order before anything is joined: they shuffle once, each counts
    once, and an order with very many lines is reduced before the shuffle.
    """
    per_order = lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("quantity"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    parents = (orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"))
               .join(customer.select("c_custkey", "c_nationkey"),
                     F.col("o_custkey") == F.col("c_custkey"), "left")
               .join(nation.select("n_nationkey", "n_name"),
                     F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    return (per_order.join(parents, F.col("l_orderkey") == F.col("o_orderkey"), "left")
            .groupBy("n_nationkey", "n_name", "order_year")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
                 F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")))


def take_back(inserted: DataFrame, deleted: DataFrame) -> DataFrame:
    """Per distinct row of ``deleted``: copies in ``inserted`` and in ``deleted``.

    Rows are equal when all columns are (NULLs too).  Only rows equal to a
    deleted one are counted; the rest of ``inserted`` is not shuffled when the
    deleted rows are few.
    """
    columns = deleted.columns
    wanted = deleted.distinct().select(*[F.col(c).alias(f"_d_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in columns])
    hit = inserted.select(*columns).join(wanted, same, "left_semi")
    return (hit.select(*columns, F.lit(1).alias("_i"), F.lit(0).alias("_d"))
            .unionByName(deleted.select(*columns, F.lit(0).alias("_i"), F.lit(1).alias("_d")))
            .groupBy(*columns).agg(F.sum("_i").alias("inserted"), F.sum("_d").alias("deleted")))


def repeated(rows: DataFrame, copies: str, block: int = 10_000) -> DataFrame:
    """Each row as often as its column ``copies`` says, in blocks that keep the
    list of copies of a very frequent row short."""
    n = F.col(copies)
    return (rows.filter(n > 0)
            .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / block))))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.lit(block), n - F.col("_block") * block))))
            .drop("_block", "_copy", copies))
