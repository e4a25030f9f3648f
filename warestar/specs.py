"""Declarative specs for the eight warehouse entities and the seven mart tables.

Each entity lists its columns in file (and RAW) order.  A column has a RAW type
(``long`` for integer fields, ``string`` for everything else), a cleansing rule,
a CORE width and whether it is required.  The cleansing rules are:

``Q``    strip double quotes from both ends
``QB``   strip any mix of double quotes and blanks from both ends
``QBD``  strip any mix of double quotes, blanks and full stops from both ends
``M``    money with a decimal comma, typed as double
``D``    a ``d.M.yy`` date, typed as date
``None`` passed through unchanged
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    raw_type: str = "string"  # "long" or "string"
    rule: str | None = None
    width: int | None = None
    required: bool = False

    @property
    def core_type(self) -> T.DataType:
        if self.rule == "M":
            return T.DoubleType()
        if self.rule == "D":
            return T.DateType()
        return T.LongType() if self.raw_type == "long" else T.StringType()

    @property
    def raw_spark_type(self) -> T.DataType:
        return T.LongType() if self.raw_type == "long" else T.StringType()


def _key(name: str, required: bool = False) -> Column:
    return Column(name, "long", None, None, required)


@dataclass(frozen=True)
class Entity:
    name: str
    file_name: str
    delimiter: str
    columns: tuple[Column, ...]
    keys: tuple[str, ...]
    lineage: tuple[str, ...] = field(
        default=("src_file", "src_modified", "loaded_at", "change_action"))

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def raw_schema(self) -> T.StructType:
        fields = [T.StructField(c.name, c.raw_spark_type, True) for c in self.columns]
        fields += [
            T.StructField("src_file", T.StringType(), True),
            T.StructField("src_modified", T.TimestampType(), True),
            T.StructField("loaded_at", T.TimestampType(), True),
            T.StructField("change_action", T.StringType(), True),
        ]
        return T.StructType(fields)

    @property
    def core_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.core_type, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


# The widths are the CORE widths of the warehouse schema; the staged file names
# and delimiters are those of the daily deliveries.
REGION = Entity("region", "h_region.csv", ",", (
    _key("r_regionkey"),
    Column("r_name", rule="QB", width=25),
    Column("r_comment", rule="QBD", width=152),
), keys=("r_regionkey",))

NATION = Entity("nation", "h_nation.dsv", "|", (
    _key("n_nationkey", required=True),
    Column("n_name", rule="QB", width=27),
    _key("n_regionkey"),
    Column("n_comment", rule="QBD", width=155),
), keys=("n_nationkey",))

CUSTOMER = Entity("customer", "h_customer.dsv", "|", (
    _key("c_custkey", required=True),
    Column("c_name", rule="Q", width=25),
    Column("c_address", rule="Q", width=40),
    _key("c_nationkey"),
    Column("c_phone", rule="QB", width=15),
    Column("c_acctbal", rule="M"),
    Column("c_mktsegment", rule="QB", width=10),
    Column("c_comment", rule="QBD", width=117),
), keys=("c_custkey",))

SUPPLIER = Entity("supplier", "h_supplier.dsv", "|", (
    _key("s_suppkey", required=True),
    Column("s_name", rule="QB", width=25),
    Column("s_address", rule="QB", width=40),
    _key("s_nationkey"),
    Column("s_phone", rule="QB", width=15),
    Column("s_acctbal", rule="M"),
    Column("s_comment", rule="QBD", width=101),
), keys=("s_suppkey",))

PART = Entity("part", "h_part.dsv", "|", (
    _key("p_partkey", required=True),
    Column("p_name", rule="Q", width=55),
    Column("p_mfgr", rule="QB", width=25),
    Column("p_brand", rule="QB", width=10),
    Column("p_type", rule="Q", width=25),
    _key("p_size"),
    Column("p_container", rule="QB", width=10),
    _key("p_retailprice"),
    Column("p_comment", rule="QBD", width=23),
), keys=("p_partkey",))

PARTSUPP = Entity("partsupp", "h_partsupp.dsv", "|", (
    _key("ps_partkey", required=True),
    _key("ps_suppkey", required=True),
    _key("ps_availqty"),
    Column("ps_supplycost", rule="M", required=True),
    Column("ps_comment", rule="QBD", width=199),
), keys=("ps_partkey", "ps_suppkey"))

ORDERS = Entity("orders", "h_order.dsv", "|", (
    _key("o_orderkey", required=True),
    _key("o_custkey", required=True),
    Column("o_orderstatus", rule="Q", width=1),
    Column("o_totalprice", rule="M"),
    Column("o_orderdate", rule="D"),
    Column("o_orderpriority", rule="QB", width=15),
    Column("o_clerk", rule="QB", width=15),
    _key("o_shippriority"),
    Column("o_comment", rule="QBD", width=79),
), keys=("o_orderkey",))

LINEITEM = Entity("lineitem", "h_lineitem.dsv", "|", (
    _key("l_orderkey", required=True),
    _key("l_partkey", required=True),
    _key("l_suppkey", required=True),
    _key("l_linenumber", required=True),
    _key("l_quantity", required=True),
    Column("l_extendedprice", rule="M", required=True),
    Column("l_discount", rule="M", required=True),
    Column("l_tax", rule="M", required=True),
    Column("l_returnflag", rule="Q", width=1),
    Column("l_linestatus", rule="Q", width=1),
    Column("l_shipdate", rule="D"),
    Column("l_commitdate", rule="D"),
    Column("l_receiptdate", rule="D"),
    Column("l_shipinstruct", rule="QB", width=25),
    Column("l_shipmode", rule="QB", width=10),
    Column("l_comment", rule="QBD", width=44),
), keys=("l_orderkey", "l_linenumber"))

ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (REGION, NATION, CUSTOMER, SUPPLIER, PART, PARTSUPP, ORDERS, LINEITEM)
}

ENTITY_BY_FILE: dict[str, Entity] = {e.file_name: e for e in ENTITIES.values()}

# Mart tables in the order the refresh updates them, with their merge keys.
MART_TABLES: tuple[str, ...] = (
    "fact", "dim_nation", "dim_orders", "dim_customer", "dim_supplier",
    "dim_part", "dim_lineitem",
)

MERGE_KEYS: dict[str, tuple[str, ...]] = {
    "fact": ("l_orderkey", "l_partkey", "l_suppkey", "c_custkey", "n_nationkey"),
    "dim_nation": ("n_nationkey",),
    "dim_orders": ("o_orderkey",),
    "dim_customer": ("c_custkey",),
    "dim_supplier": ("s_suppkey",),
    "dim_part": ("p_partkey",),
    "dim_lineitem": ("l_orderkey",),
}

REFRESH_MESSAGE = "Finished filling data mart layer."

# CORE entities each mart table is built from.
TABLE_SOURCES: dict[str, tuple[str, ...]] = {
    "fact": ("lineitem", "orders", "customer", "nation"),
    "dim_nation": ("nation", "region"),
    "dim_orders": ("orders",),
    "dim_customer": ("customer",),
    "dim_supplier": ("supplier",),
    "dim_part": ("part",),
    "dim_lineitem": ("lineitem", "partsupp"),
}


def sources_of(tables) -> list[str]:
    """CORE entities needed to build ``tables``, in entity order."""
    needed = {e for t in tables for e in TABLE_SOURCES[t]}
    return [e for e in ENTITIES if e in needed]
