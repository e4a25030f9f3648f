"""Fact rows of lines that arrived before their order, customer or nation.

Beside the as-of fact stream, which resolves a line when it arrives, this one keeps
lines open until parents loaded later give them a full match, and then appends their
fact rows, once.

The four RAW tables are read as one stream, which writes down the keys of what
arrived.  ``settle`` then resolves the open lines.  It publishes the lines and their
fact rows in one folder, so a stop in between loses or repeats nothing.  What counts
is when rows were loaded, not the order in which the stream reads them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warestar.operators.cleanse import cleanse
from warestar.operators.mart import FACT_COLUMNS
from warestar.sources.raw import utc_instant
from warestar.sources.tables import join_path, publish, read_table, subfolders, write_table
from warestar.specs import ENTITIES
from warestar.streaming.change_stream import change_stream

#: Per table, its own key and the key it refers to.
KEYS = {"lineitem": ("l_orderkey", None), "orders": ("o_orderkey", "o_custkey"),
        "customer": ("c_custkey", "c_nationkey"), "nation": ("n_nationkey", None)}
ARRIVALS = "entity string, key long, refers_to long, l_partkey long, l_suppkey long, loaded_at timestamp"
LINES = "l_orderkey long, l_partkey long, l_suppkey long, loaded_at timestamp, resolved_at timestamp, open boolean"
ROWS = ", ".join(f"{c} long" for c in FACT_COLUMNS) + ", loaded_at timestamp, resolved_at timestamp"


def start_arrivals(spark: SparkSession, raw_paths: dict[str, list[str]], folder: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Stream the keys of valid lines, orders, customers and nations into ``folder``."""
    def keys(name: str) -> DataFrame:
        own, other = KEYS[name]
        rows = cleanse(change_stream(spark, raw_paths[name], ENTITIES[name]), ENTITIES[name], keep=["loaded_at"])
        part = [F.col(c) if name == "lineitem" else F.lit(None).cast("long").alias(c) for c in ("l_partkey", "l_suppkey")]
        return rows.select(F.lit(name).alias("entity"), F.col(own).alias("key"),
                           (F.col(other) if other else F.lit(None).cast("long")).alias("refers_to"), *part, "loaded_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(spark, join_path(folder, "arrivals", f"batch-{batch_id:012d}"), lambda hidden: write_table(batch, hidden))

    writer = (reduce(DataFrame.union, map(keys, KEYS)).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def full_matches(arrivals: DataFrame) -> DataFrame:
    """Each order with its customers and nations, and since when all were loaded.

    Repeated rows are reduced to the first load of each pair of keys before the joins.
    """
    def first(name: str, key: str, other: str | None, loaded: str) -> DataFrame:
        keys = [F.col("key").alias(key)] + ([F.col("refers_to").alias(other)] if other else [])
        return arrivals.where(F.col("entity") == name).groupBy(*keys).agg(F.min("loaded_at").alias(loaded))

    return (first("orders", "o_orderkey", "o_custkey", "_o")
            .join(first("customer", "c_custkey", "c_nationkey", "_c"), F.col("o_custkey") == F.col("c_custkey"))
            .join(first("nation", "n_nationkey", None, "_n"), F.col("c_nationkey") == F.col("n_nationkey"))
            .select("o_orderkey", "c_custkey", "n_nationkey", F.greatest("_o", "_c", "_n").alias("matched_at")))


def settle(spark: SparkSession, folder: str, through: dt.datetime | None = None) -> None:
    """Resolve the open lines against all parents that have arrived.

    ``through`` says up to which load time everything has arrived; lines resolved
    later than that stay open until a later call, as an earlier parent may still
    come.  Without it, everything that arrived counts as complete.
    """
    settled, arrived = join_path(folder, "settled"), join_path(folder, "arrivals")
    earlier, batches = subfolders(spark, settled), subfolders(spark, arrived)
    if not batches:
        return
    # A settled folder is named by its place and by the last batch it took in.
    taken = earlier[-1].split("-", 1)[1] if earlier else ""
    fresh = [join_path(arrived, b) for b in batches if b > taken]
    columns = ["l_orderkey", "l_partkey", "l_suppkey", "loaded_at"]
    lines = spark.createDataFrame([], LINES).select(*columns)
    if earlier:
        lines = read_table(spark, join_path(settled, earlier[-1], "lines")).where("open").select(*columns)
    if fresh:
        new = spark.read.schema(ARRIVALS).parquet(*fresh).where("entity = 'lineitem'")
        lines = lines.unionByName(new.withColumnRenamed("key", "l_orderkey").select(*columns))

    matches = full_matches(read_table(spark, arrived))
    first = matches.groupBy("o_orderkey").agg(F.min("matched_at").alias("resolved_at"))
    pending = F.col("resolved_at").isNull() | (F.lit(False) if through is None else F.col("resolved_at") > utc_instant(through))
    dated = (lines.join(first, F.col("l_orderkey") == F.col("o_orderkey"), "left")
             .where(F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("loaded_at")))
             .select(*columns, "resolved_at", pending.alias("open")))

    def write(hidden: str) -> None:
        write_table(dated, join_path(hidden, "lines"))
        closed = read_table(spark, join_path(hidden, "lines")).where("not open")
        rows = closed.join(matches, (F.col("l_orderkey") == F.col("o_orderkey")) & (F.col("resolved_at") == F.col("matched_at")))
        write_table(rows.select(*FACT_COLUMNS, "loaded_at", "resolved_at"), join_path(hidden, "rows"))

    publish(spark, join_path(settled, f"{len(earlier) + 1:09d}-{batches[-1]}"), write)


def late_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All fact rows appended so far, with their line's load time and when they were
    resolved."""
    try:
        return spark.read.schema(ROWS).parquet(join_path(folder, "settled", "[^_]*", "rows"))
    except AnalysisException:
        return spark.createDataFrame([], ROWS)
