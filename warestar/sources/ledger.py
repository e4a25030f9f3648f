"""The ledger of loaded file versions, and the one way to load new ones into RAW.

Each load of an entity is a folder of its RAW table.  Beside the rows it holds a
hidden table of the file versions they came from; the ledger is all of these tables
together.  A folder is published by one rename, so a version and its rows appear
together or not at all, and whatever loads files (a delivery, a stage folder, a
watch) sees what the others have loaded.  One loader runs at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warestar.concurrency import run_concurrently
from warestar.sources.raw import raw_table_path, read_raw
from warestar.sources.staged import LOADED, entity_lines, read_split_lines, split_by_entity, typed_raw_rows, version_status
from warestar.sources.tables import Warehouse, is_complete, join_path, publish, read_table, write_table
from warestar.specs import ENTITIES

VERSIONS = "_versions"
#: ``insert_rows`` are the rows that the load added; ``origin`` says what brought the file.
LEDGER_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
    T.StructField("origin", T.StringType()),
    T.StructField("insert_rows", T.LongType()),
])
LANDED = "raw"


def read_ledger(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Every file version that the warehouse's RAW tables hold."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(warehouse.path("raw", "*", "[^_]*", VERSIONS))
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def enter_landed(spark: SparkSession, raw_dir: str, warehouse: Warehouse, entities: list[str] | None = None) -> None:
    """Enter the versions of the landed RAW tables in ``raw_dir``, once.

    Their rows stay where they are; later loads read the ledger in their place.
    """
    def enter(name: str):
        path = raw_table_path(raw_dir, name)
        inserted = F.count_if(F.col("change_action") == F.lit("INSERT"))
        versions = (read_raw(spark, path, ENTITIES[name])
                    .groupBy(F.col("src_file").alias("file_path"), F.col("src_modified").alias("file_modified"))
                    .agg(inserted.alias("insert_rows"))
                    .select(F.lit(name).alias("entity"), "file_path", "file_modified", F.lit(LANDED).alias("origin"), "insert_rows"))
        folder = join_path(warehouse.raw(name), f"landed-{hashlib.sha256(path.encode()).hexdigest()[:12]}")
        return lambda: publish(spark, folder, lambda hidden: write_table(versions, join_path(hidden, VERSIONS)))

    run_concurrently({n: enter(n) for n in entities or ENTITIES})


def new_load(kind: str = "load") -> str:
    """A name for one load; later loads sort after earlier ones."""
    return f"{kind}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"


def load_new_versions(spark: SparkSession, staged: DataFrame, warehouse: Warehouse, load: str, origin: str = "staged",
                      loaded_at: dt.datetime | None = None, entities: list[str] | None = None) -> DataFrame:
    """Load every well-formed staged version that the ledger lacks; returns the status
    of each version.

    All rows of a load share one ``loaded_at``.  The lines, split by entity, and the
    status are written before any row is loaded.  A load that was interrupted goes
    on from there when it is run again under the same name ``load``: what it has
    published stays, and the rest follows.
    """
    lines_path, status_path = warehouse.path("loads", load, "lines"), warehouse.path("loads", load, "status")
    if not is_complete(spark, status_path):
        split_by_entity(staged, lines_path)
        status = version_status(read_split_lines(spark, lines_path), read_ledger(spark, warehouse))
        if entities is not None:
            status = status.where(F.col("entity").isin(entities))
        write_table(status.withColumn("loaded_at", F.lit(loaded_at or dt.datetime.now(dt.timezone.utc))), status_path)
    lines, status = read_split_lines(spark, lines_path), read_table(spark, status_path)
    taken = status.where(F.col("status") == LOADED)

    def publish_entity(name: str, when: dt.datetime):
        versions = taken.where(F.col("entity") == name)
        version = ["file_path", "file_modified"]
        rows = typed_raw_rows(entity_lines(lines, ENTITIES[name]).join(versions.select(*version), version, "left_semi"),
                              ENTITIES[name], when)
        entries = versions.select("entity", *version, F.lit(origin).alias("origin"), F.col("rows_loaded").alias("insert_rows"))

        def write(hidden: str) -> None:
            write_table(rows, hidden)
            write_table(entries, join_path(hidden, VERSIONS))

        return lambda: publish(spark, join_path(warehouse.raw(name), load), write)

    # At most one row per entity.
    run_concurrently({name: publish_entity(name, when)
                      for name, when in taken.groupBy("entity").agg(F.max("loaded_at")).collect()})
    return status.drop("loaded_at")
