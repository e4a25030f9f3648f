"""RAW change streams and incremental cleansing into CORE.

A RAW table is append-only, so its change stream is a file stream over its
locations: the checkpoint records which files were consumed, and a restart
resumes after them.  Each micro-batch is cleansed and written as its own
subdirectory of the CORE and quarantine tables; a batch that is replayed after
a failure overwrites its earlier attempt, so every RAW row lands exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warestar.operators.cleanse import cleanse, quarantined
from warestar.sources.tables import (
    Warehouse,
    read_table,
    stream_glob,
    write_batch,
)
from warestar.specs import ENTITIES, Entity

# Files per micro-batch, which bounds the size of one batch on large backlogs.
MAX_FILES_PER_TRIGGER = 1000

# A file stream ignores files dated this long before the newest it has seen.
# Backfills and copies keep old dates, so no file may count as too old.
MAX_FILE_AGE = "36500d"

QUARANTINE_COLUMNS = ["column_name", "reason"]


def change_stream(spark: SparkSession, raw_paths: list[str], entity: Entity,
                  max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Streaming DataFrame of the RAW rows not yet consumed.

    Several locations (for example the landed history and this warehouse's
    own loads) form one stream, each tracked by the checkpoint on its own.
    Each location is read through a glob, which may match nothing until the
    first load lands there, and with its subfolders, where batch loads land.
    """
    streams = [
        spark.readStream.schema(entity.raw_schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .parquet(stream_glob(p))
        for p in raw_paths
    ]
    return reduce(DataFrame.union, streams)


def quarantine_schema(entity: Entity):
    from pyspark.sql import types as T

    return T.StructType(list(entity.raw_schema.fields) + [
        T.StructField("column_name", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ])


def cleanse_batch(entity: Entity, core_path: str, quarantine_path: str):
    """The ``foreachBatch`` function that cleanses one micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Each sink cleanses the batch's files itself: parsing them again costs less
        # than keeping every cleansed row, with its RAW text, for the second write.
        name = f"batch-{batch_id:012d}"
        write_batch(cleanse(batch, entity), core_path, name)
        write_batch(quarantined(batch, entity), quarantine_path, name)

    return write


def start_cleanse(spark: SparkSession, raw_paths: list[str], entity: Entity,
                  warehouse: Warehouse, available_now: bool = True,
                  checkpoint_name: str | None = None) -> StreamingQuery:
    """Start the incremental cleanse of one entity.

    With ``available_now`` the query drains what is there and stops;
    otherwise it keeps running and picks up new RAW files as they land.
    """
    core_path = warehouse.core(entity.name)
    quarantine_path = warehouse.quarantine(entity.name)
    writer = (change_stream(spark, raw_paths, entity).writeStream
              .foreachBatch(cleanse_batch(entity, core_path, quarantine_path))
              .option("checkpointLocation",
                      warehouse.checkpoint(checkpoint_name or f"cleanse_{entity.name}")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def drain(spark: SparkSession, raw_paths: dict[str, list[str]], warehouse: Warehouse,
          entities: list[str] | None = None) -> None:
    """Run the cleanse streams of several entities at once until each has
    consumed every available RAW row, then return."""
    queries = [start_cleanse(spark, raw_paths[name], ENTITIES[name], warehouse)
               for name in (entities or list(ENTITIES))]
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:  # surface every failed stream, not just the first
            errors.append(exc)
    if errors:
        raise errors[0]


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table, or an empty DataFrame of its schema while nothing was written."""
    try:
        return read_table(spark, path, schema).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_core(spark: SparkSession, warehouse: Warehouse, entity: Entity) -> DataFrame:
    """The CORE table of an entity as the streams wrote it."""
    return read_or_empty(spark, warehouse.core(entity.name), entity.core_schema)


def read_quarantine(spark: SparkSession, warehouse: Warehouse, entity: Entity) -> DataFrame:
    """The quarantine table of an entity."""
    return read_or_empty(spark, warehouse.quarantine(entity.name), quarantine_schema(entity))


def raw_locations(base_raw: str, warehouse: Warehouse, entity: Entity) -> list[str]:
    """The landed RAW table plus this warehouse's own loads for ``entity``."""
    return [base_raw, warehouse.raw(entity.name)]

