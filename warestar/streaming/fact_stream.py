"""Fact rows built continuously as line items stream in.

Three forms:

* ``start_asof_fact`` resolves each line only against order, customer and
  nation rows loaded at or before the line itself, so the result does not
  depend on when the stream happens to run (stream-static left joins with a
  load-time condition, written by the exactly-once file sink).
* ``start_micro_batch_fact`` joins each micro-batch to the parent tables as
  they are when the batch runs.
* ``start_dashboard_counts`` keeps distinct buying customers per nation as
  streaming state: one operator remembers each (nation, customer) pair and lets
  only new ones pass, the next one adds them up per nation.  A batch costs what
  its own lines cost, however many pairs are known, and restarts lose nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warestar.operators.cleanse import inserts, valid_rows, with_faults
from warestar.operators.mart import FACT_COLUMNS, build_fact, order_parents
from warestar.sources.tables import read_table, write_batch
from warestar.specs import LINEITEM
from warestar.streaming.change_stream import change_stream


def cleansed_line_stream(spark: SparkSession, raw_paths: list[str]) -> DataFrame:
    """Valid CORE line items of the RAW lineitem change stream, each with its
    RAW ``loaded_at``."""
    lines = with_faults(inserts(change_stream(spark, raw_paths, LINEITEM)), LINEITEM,
                        keep=["loaded_at"])
    return valid_rows(lines, LINEITEM, keep=["loaded_at"])


def asof_fact(lines: DataFrame, orders: DataFrame, customer: DataFrame,
              nation: DataFrame) -> DataFrame:
    """Fact rows where each hop matches only parent rows loaded at or before
    the line; a hop without such a match is NULL, as are the later hops.

    ``lines`` carries ``loaded_at``; the parents carry theirs.
    """
    o = orders.select(F.col("o_orderkey"), F.col("o_custkey"),
                      F.col("loaded_at").alias("_o_loaded"))
    c = customer.select(F.col("c_custkey"), F.col("c_nationkey"),
                        F.col("loaded_at").alias("_c_loaded"))
    n = nation.select(F.col("n_nationkey"), F.col("loaded_at").alias("_n_loaded"))
    at = F.col("loaded_at")
    return (lines.select("l_orderkey", "l_partkey", "l_suppkey", "loaded_at")
            .join(o, (F.col("l_orderkey") == F.col("o_orderkey"))
                  & (F.col("_o_loaded") <= at), "left")
            .join(c, (F.col("o_custkey") == F.col("c_custkey"))
                  & (F.col("_c_loaded") <= at), "left")
            .join(n, (F.col("c_nationkey") == F.col("n_nationkey"))
                  & (F.col("_n_loaded") <= at), "left")
            .select(*FACT_COLUMNS, "loaded_at"))


def start_asof_fact(spark: SparkSession, raw_paths: list[str], parents: dict[str, DataFrame],
                    sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream as-of fact rows into a Parquet sink; appends only."""
    rows = asof_fact(cleansed_line_stream(spark, raw_paths), parents["orders"],
                     parents["customer"], parents["nation"])
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_micro_batch_fact(spark: SparkSession, raw_paths: list[str],
                           parents: Callable[[], dict[str, DataFrame]], sink_path: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream fact rows, joining each micro-batch to the parent tables that
    ``parents()`` returns when the batch runs.  Each batch lands once in its
    own subdirectory of the sink."""

    def write(batch: DataFrame, batch_id: int) -> None:
        p = parents()
        write_batch(build_fact(batch, p["orders"], p["customer"], p["nation"]),
                    sink_path, f"batch-{batch_id:012d}")

    lines = cleansed_line_stream(spark, raw_paths).drop("loaded_at")
    writer = (lines.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _once_per_arrow_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def start_dashboard_counts(spark: SparkSession, raw_paths: list[str],
                           parents: dict[str, DataFrame], counts_path: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep distinct buying customers per fact nation key current.

    Each line is resolved through the order-sized parent relation.  Streaming
    deduplication moves every row by its pair, so repeated pairs are first dropped
    where they are read: a pair with very many lines is no hot key.  Every batch
    writes the new counts of the nations that changed under ``counts_path``;
    ``latest_counts`` reads the newest one of each nation.
    """
    keys = order_parents(parents["orders"], parents["customer"], parents["nation"])
    pairs = (cleansed_line_stream(spark, raw_paths).select("l_orderkey")
             .join(keys, F.col("l_orderkey") == F.col("o_orderkey"), "left")
             .select("n_nationkey", "c_custkey"))
    counts = (pairs.mapInArrow(_once_per_arrow_batch, pairs.schema)
              .dropDuplicates(["n_nationkey", "c_custkey"])
              .groupBy("n_nationkey").agg(F.count("c_custkey").alias("customer_number")))

    def write(batch: DataFrame, batch_id: int) -> None:
        # At most one row per nation: a single file, which readers see whole or not at all.
        write_batch(batch.withColumn("batch", F.lit(batch_id)).coalesce(1), counts_path, f"batch-{batch_id:012d}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The newest count of every nation: ``n_nationkey`` and ``customer_number``."""
    return (read_table(spark, counts_path).groupBy("n_nationkey")
            .agg(F.max_by("customer_number", "batch").alias("customer_number")))
