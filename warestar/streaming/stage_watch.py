"""Watch the stage and load each new file version into RAW as it appears.

The stage is read as a stream of staged lines (``file_path``, ``file_modified``,
``file_size``, ``line_no``, ``line``).  The lines of one file version may arrive in
several batches: they wait until the version is whole, by its size, and are then
loaded under the ledger that all loaders share.  Each batch is a load of its own
name, so a batch that is replayed after a stop loads nothing twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from warestar.sources.ledger import load_new_versions
from warestar.sources.tables import Warehouse, join_path, publish, read_table, subfolders, write_table
from warestar.streaming.change_stream import MAX_FILE_AGE

STAGED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("file_modified", T.TimestampType(), True),
    T.StructField("file_size", T.LongType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])
VERSION = ["file_path", "file_modified"]


def watch_batch(spark: SparkSession, warehouse: Warehouse):
    """The ``foreachBatch`` function of the stage watch."""
    waiting = warehouse.path("stage_watch", "waiting")

    def write(batch: DataFrame, batch_id: int) -> None:
        load = f"watch-{batch_id:012d}"
        lines = batch
        for before in [b for b in subfolders(spark, waiting) if b < load][-1:]:
            lines = lines.unionByName(read_table(spark, join_path(waiting, before), STAGED_SCHEMA))
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Each line counts with its line end, which the last one may lack.
            whole = (lines.groupBy(*VERSION)
                     .agg(F.sum(F.octet_length("line") + 1).alias("bytes"), F.max("file_size").alias("size"))
                     .filter(F.col("bytes") + 1 >= F.col("size")).select(*VERSION))
            load_new_versions(spark, lines.join(whole, VERSION, "left_semi").select(*STAGED_SCHEMA.names), warehouse, load, origin="watch")
            rest = lines.join(whole, VERSION, "left_anti").select(*STAGED_SCHEMA.names)
            publish(spark, join_path(waiting, load), lambda hidden: write_table(rest, hidden))
        finally:
            lines.unpersist()

    return write


def start_stage_watch(spark: SparkSession, stage_path: str, warehouse: Warehouse, available_now: bool = True,
                      bytes_per_trigger: int = 1 << 30) -> StreamingQuery:
    """Start watching ``stage_path`` (a directory or glob of staged-line files).

    A batch takes files up to ``bytes_per_trigger``, at least one: a backlog of many
    small files is a few loads, and a large one does not come at once.
    """
    stream = (spark.readStream.schema(STAGED_SCHEMA)
              .option("maxBytesPerTrigger", bytes_per_trigger)
              .option("maxFileAge", MAX_FILE_AGE)
              .parquet(stage_path))
    writer = (stream.writeStream.foreachBatch(watch_batch(spark, warehouse))
              .option("checkpointLocation", warehouse.checkpoint("stage_watch")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def watch_status(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """One row per version the watch has seen whole, with what came of it at first."""
    seen = read_table(spark, warehouse.path("loads", "watch-*", "status"))
    first = F.min_by(F.struct("entity", "status", "rows_loaded"), "loaded_at").alias("first")
    return seen.groupBy(*VERSION).agg(first).select(*VERSION, "first.*")
