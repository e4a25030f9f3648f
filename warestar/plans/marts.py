"""Mart jobs over the landed RAW tables: first builds and dashboards.

Each job derives CORE from the RAW tables in ``raw_dir`` (the folder holding
``raw_<entity>.parquet``), writes what it builds under a fresh warehouse root
in the cluster's shared folder, and returns a DataFrame read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warestar.operators import dashboard
from warestar.operators.mart import build_table, flatten_star
from warestar.operators.merge import build_mart
from warestar.plans.core import core_tables, materialize_core, raw_tables
from warestar.sources.tables import Warehouse, new_run_root, read_table, write_table


def _first_build(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse(new_run_root(spark, f"build_{table}"))
    write_table(build_table(table, core_tables(spark, raw_dir)), warehouse.mart(table))
    return read_table(spark, warehouse.mart(table))


def first_build_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact table: each line with its part, supplier, buying customer and
    that customer's nation."""
    return _first_build(spark, raw_dir, "fact")


def first_build_dim_nation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """dim_nation: nations with their region's name and comment."""
    return _first_build(spark, raw_dir, "dim_nation")


def first_build_dim_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """dim_orders: CORE orders without the customer key."""
    return _first_build(spark, raw_dir, "dim_orders")


def first_build_dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """dim_customer: CORE customers without the nation key."""
    return _first_build(spark, raw_dir, "dim_customer")


def first_build_dim_supplier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """dim_supplier: CORE suppliers without the nation key."""
    return _first_build(spark, raw_dir, "dim_supplier")


def first_build_dim_part(spark: SparkSession, raw_dir: str) -> DataFrame:
    """dim_part: every CORE part row."""
    return _first_build(spark, raw_dir, "dim_part")


def first_build_dim_lineitem(spark: SparkSession, raw_dir: str) -> DataFrame:
    """dim_lineitem: line measures with the matching supply offer."""
    return _first_build(spark, raw_dir, "dim_lineitem")


def counts_frame(spark: SparkSession, counts: dict[str, int], key: str = "table_name",
                 value: str = "row_count") -> DataFrame:
    schema = T.StructType([T.StructField(key, T.StringType(), False),
                           T.StructField(value, T.LongType(), False)])
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)


def first_build_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build all seven mart tables from CORE; one row per table with the rows
    written to it."""
    warehouse = Warehouse(new_run_root(spark, "build_mart"))
    core = materialize_core(spark, raw_tables(spark, raw_dir), warehouse)
    counts = build_mart(spark, core, warehouse)
    return counts_frame(spark, counts)


def _star(spark: SparkSession, raw_dir: str, tables: tuple[str, ...], name: str
          ) -> tuple[Warehouse, dict[str, DataFrame]]:
    """Build the named mart tables over all of CORE and read them back."""
    warehouse = Warehouse(new_run_root(spark, name))
    build_mart(spark, core_tables(spark, raw_dir), warehouse, tables=tables)
    return warehouse, {t: read_table(spark, warehouse.mart(t)) for t in tables}


def customers_by_nation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dashboard: distinct buying customers per customer nation, with the
    nation's name, largest first; registered as the ``customers_by_nation`` view."""
    _, star = _star(spark, raw_dir, ("fact", "dim_nation"), "customers_by_nation")
    return dashboard.register_dashboard(star["fact"], star["dim_nation"])


def customers_by_nation_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dashboard with HyperLogLog++ customer counts for very large facts."""
    _, star = _star(spark, raw_dir, ("fact", "dim_nation"), "customers_by_nation_approx")
    return dashboard.customers_by_nation(star["fact"], star["dim_nation"], approx=True)


def customers_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct buying customers per region of the customer's nation."""
    _, star = _star(spark, raw_dir, ("fact", "dim_nation"), "customers_by_region")
    return dashboard.customers_by_region(star["fact"], star["dim_nation"])


def suppliers_by_customer_nation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct suppliers serving the customers of each nation."""
    _, star = _star(spark, raw_dir, ("fact", "dim_nation"), "suppliers_by_customer_nation")
    return dashboard.suppliers_by_customer_nation(star["fact"], star["dim_nation"])


def orders_by_nation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct orders with at least one line per customer nation."""
    _, star = _star(spark, raw_dir, ("fact", "dim_nation"), "orders_by_nation")
    return dashboard.orders_by_nation(star["fact"], star["dim_nation"])


def wide_fact_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The flattened star: fact rows with order, customer and nation attributes."""
    tables = ("fact", "dim_orders", "dim_customer", "dim_nation")
    _, star = _star(spark, raw_dir, tables, "wide_fact_export")
    return flatten_star(star["fact"], star["dim_orders"], star["dim_customer"],
                        star["dim_nation"])


def order_line_fanout(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order, the rows a report joining fact and dim_lineitem on the
    order key would produce: fact rows times line rows.

    Both tables are first reduced to one count per order, so the fan-out is
    measured without producing it; an order of n lines in both shows n * n.
    """
    _, star = _star(spark, raw_dir, ("fact", "dim_lineitem"), "order_line_fanout")
    fact = star["fact"].groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("fact_rows"))
    lines = (star["dim_lineitem"].groupBy(F.col("l_orderkey").alias("_k"))
             .agg(F.count(F.lit(1)).alias("line_rows")))
    return (fact.join(lines, F.col("l_orderkey") == F.col("_k"), "inner")
            .select("l_orderkey", "fact_rows", "line_rows",
                    (F.col("fact_rows") * F.col("line_rows")).alias("joined_rows")))
