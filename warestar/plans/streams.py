"""Streaming jobs over the landed line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.operators.dashboard import label_with_nation
from warestar.operators.mart import build_dim_nation
from warestar.plans.core import materialize_core, raw_tables
from warestar.sources.raw import raw_table_path
from warestar.sources.tables import Warehouse, new_run_root, read_table
from warestar.streaming.fact_stream import (
    latest_counts,
    start_asof_fact,
    start_dashboard_counts,
    start_micro_batch_fact,
)
from warestar.streaming.late_parents import KEYS, late_fact_rows, settle, start_arrivals


def written_parents(spark: SparkSession, raw_dir: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """CORE of the tables that lines are resolved against, cleansed and written
    once, before the stream starts, and not again for every micro-batch."""
    raws = raw_tables(spark, raw_dir)
    return materialize_core(spark, {k: raws[k] for k in ("region", "nation", "customer", "orders")}, warehouse)


def stream_fact_asof_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows built as lines stream in, each resolved against the parents
    loaded by the line's own load time; with the line's ``loaded_at``."""
    warehouse = Warehouse(new_run_root(spark, "stream_fact_asof_load"))
    parents = written_parents(spark, raw_dir, warehouse)
    sink = warehouse.path("stream", "fact_asof")
    query = start_asof_fact(spark, [raw_table_path(raw_dir, "lineitem")], parents, sink,
                            warehouse.checkpoint("fact_asof"))
    query.awaitTermination()
    return spark.read.parquet(sink)


def stream_fact_micro_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows built per micro-batch of lines against the current parents."""
    warehouse = Warehouse(new_run_root(spark, "stream_fact_micro_batch"))
    parents = written_parents(spark, raw_dir, warehouse)
    sink = warehouse.path("stream", "fact")
    query = start_micro_batch_fact(spark, [raw_table_path(raw_dir, "lineitem")],
                                   lambda: parents, sink,
                                   warehouse.checkpoint("fact_micro_batch"))
    query.awaitTermination()
    return read_table(spark, sink)


def stream_fact_late_parents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows of lines that were loaded before their order, customer or nation,
    appended once the missing parent was loaded."""
    warehouse = Warehouse(new_run_root(spark, "stream_fact_late_parents"))
    folder = warehouse.path("stream", "late_parents")
    start_arrivals(spark, {n: [raw_table_path(raw_dir, n)] for n in KEYS}, folder,
                   warehouse.checkpoint("late_parents")).awaitTermination()
    settle(spark, folder)
    return late_fact_rows(spark, folder)


def stream_customers_by_nation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dashboard kept current by a stateful stream over the line items."""
    warehouse = Warehouse(new_run_root(spark, "stream_customers_by_nation"))
    core = written_parents(spark, raw_dir, warehouse)
    counts_path = warehouse.path("stream", "customers_by_nation")
    query = start_dashboard_counts(spark, [raw_table_path(raw_dir, "lineitem")], core,
                                   counts_path, warehouse.checkpoint("customers_by_nation"))
    query.awaitTermination()
    counts = latest_counts(spark, counts_path).select(
        "n_nationkey", F.col("customer_number").cast("long"))
    return label_with_nation(counts, build_dim_nation(core["nation"], core["region"]),
                             "customer_number")
