"""Jobs that report buyers, segments and suppliers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warestar.operators.trends import daily_buyers, sales_by_segment, supplier_scores, trailing_buyers
from warestar.plans.core import core_tables
from warestar.sources.tables import Warehouse, new_run_root, read_table, write_table


def customers_by_nation_trailing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dashboard over time: about how many different customers of each nation
    bought in the 28 days up to each load date.  The daily sketches it is counted
    from are kept as a mart table, and answer for any other period too."""
    core = core_tables(spark, raw_dir, keep=["loaded_at"])
    path = Warehouse(new_run_root(spark, "customers_by_nation_trailing")).mart("daily_buyers")
    write_table(daily_buyers(core["lineitem"], core["orders"], core["customer"], core["nation"]), path)
    return trailing_buyers(read_table(spark, path), days=28)


def sales_by_segment_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales per market segment, each order under the segment its customer had when
    the order was loaded."""
    core = core_tables(spark, raw_dir, keep=["loaded_at"])
    return sales_by_segment(core["lineitem"], core["orders"], core["customer"])


def supplier_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late and returned lines, revenue and supply cost of each supplier."""
    core = core_tables(spark, raw_dir, keep=["loaded_at"])
    return supplier_scores(core["lineitem"], core["partsupp"])
