"""Star-schema builds: one fact table and six dimensions from CORE.

Every join is a left outer equi-join, so unmatched rows keep NULLs and repeated
keys on either side multiply rows, as the warehouse defines.  The same builders
serve the first build and, as merge sources, every refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FACT_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "c_custkey", "n_nationkey"]

DIM_NATION_COLUMNS = ["n_nationkey", "n_name", "n_comment", "n_regionkey",
                      "r_name", "r_comment"]

DIM_LINEITEM_COLUMNS = [
    "l_orderkey", "l_linenumber", "ps_availqty", "ps_supplycost", "ps_comment",
    "l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag",
    "l_linestatus", "l_shipdate", "l_commitdate", "l_receiptdate",
    "l_shipinstruct", "l_shipmode", "l_comment",
]


def order_parents(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Each order with its buying customer and that customer's nation.

    ``orders LEFT JOIN customer LEFT JOIN nation`` reduced to the keys.  The
    chain from a line item is left-associative, and both later join
    conditions reject NULL orders, so joining the line items to this
    order-sized relation gives the same bag of rows as the written chain while
    shuffling the line items only once, on the order key.
    """
    cust = customer.select(F.col("c_custkey"), F.col("c_nationkey"))
    nat = nation.select(F.col("n_nationkey").alias("_n_key"))
    return (orders.select("o_orderkey", "o_custkey")
            .join(cust, F.col("o_custkey") == F.col("c_custkey"), "left")
            .join(nat, F.col("c_nationkey") == F.col("_n_key"), "left")
            .select("o_orderkey", "c_custkey", F.col("_n_key").alias("n_nationkey")))


def build_fact(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
               nation: DataFrame) -> DataFrame:
    """One row per line item and combination of matching order, customer and
    nation rows; a missing hop makes it and every later hop NULL."""
    parents = order_parents(orders, customer, nation)
    lines = lineitem.select("l_orderkey", "l_partkey", "l_suppkey")
    return (lines.join(parents, F.col("l_orderkey") == F.col("o_orderkey"), "left")
            .select(*FACT_COLUMNS))


def build_dim_nation(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Nation with its region's name and comment flattened in."""
    reg = region.select("r_regionkey", "r_name", "r_comment")
    return (nation.join(reg, F.col("n_regionkey") == F.col("r_regionkey"), "left")
            .select(*DIM_NATION_COLUMNS))


def build_dim_orders(orders: DataFrame) -> DataFrame:
    """CORE orders without the customer key."""
    return orders.select("o_orderkey", "o_orderstatus", "o_totalprice", "o_orderdate",
                         "o_orderpriority", "o_clerk", "o_shippriority", "o_comment")


def build_dim_customer(customer: DataFrame) -> DataFrame:
    """CORE customer without the nation key."""
    return customer.select("c_custkey", "c_name", "c_address", "c_phone",
                           "c_acctbal", "c_mktsegment", "c_comment")


def build_dim_supplier(supplier: DataFrame) -> DataFrame:
    """CORE supplier without the nation key."""
    return supplier.select("s_suppkey", "s_name", "s_address", "s_phone",
                           "s_acctbal", "s_comment")


def build_dim_part(part: DataFrame) -> DataFrame:
    """All nine CORE part columns."""
    return part.select("p_partkey", "p_name", "p_mfgr", "p_brand", "p_type",
                       "p_size", "p_container", "p_retailprice", "p_comment")


def build_dim_lineitem(lineitem: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Line measures with the matching supply offer's quantity, cost and
    comment; the part and supplier keys are dropped."""
    offers = partsupp.select("ps_partkey", "ps_suppkey", "ps_availqty",
                             "ps_supplycost", "ps_comment")
    cond = ((F.col("l_partkey") == F.col("ps_partkey"))
            & (F.col("l_suppkey") == F.col("ps_suppkey")))
    return lineitem.join(offers, cond, "left").select(*DIM_LINEITEM_COLUMNS)


def build_table(name: str, core: dict[str, DataFrame]) -> DataFrame:
    """The build query of one mart table over CORE tables keyed by entity."""
    if name == "fact":
        return build_fact(core["lineitem"], core["orders"], core["customer"], core["nation"])
    if name == "dim_nation":
        return build_dim_nation(core["nation"], core["region"])
    if name == "dim_orders":
        return build_dim_orders(core["orders"])
    if name == "dim_customer":
        return build_dim_customer(core["customer"])
    if name == "dim_supplier":
        return build_dim_supplier(core["supplier"])
    if name == "dim_part":
        return build_dim_part(core["part"])
    if name == "dim_lineitem":
        return build_dim_lineitem(core["lineitem"], core["partsupp"])
    raise KeyError(name)


def flatten_star(fact: DataFrame, dim_orders: DataFrame, dim_customer: DataFrame,
                 dim_nation: DataFrame) -> DataFrame:
    """Each fact row with its order, customer and nation attributes."""
    o = dim_orders.select(F.col("o_orderkey"), "o_orderdate", "o_orderstatus",
                          "o_totalprice")
    c = dim_customer.select(F.col("c_custkey").alias("_c_key"), "c_name", "c_mktsegment")
    n = dim_nation.select(F.col("n_nationkey").alias("_n_key"), "n_name", "r_name")
    return (fact
            .join(o, F.col("l_orderkey") == F.col("o_orderkey"), "left")
            .join(c, F.col("c_custkey") == F.col("_c_key"), "left")
            .join(n, F.col("n_nationkey") == F.col("_n_key"), "left")
            .select(*FACT_COLUMNS, "o_orderdate", "o_orderstatus", "o_totalprice",
                    "c_name", "c_mktsegment", "n_name", "r_name"))
