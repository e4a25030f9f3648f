"""Loading a stage folder of delimited text files into RAW, and on to the dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.operators.dashboard import register_dashboard
from warestar.operators.mart import build_table
from warestar.plans.daily import cleanse_streams, core_of
from warestar.sources.ledger import enter_landed, load_new_versions, new_load
from warestar.sources.raw import read_raw
from warestar.sources.stage_folder import read_stage_folder
from warestar.sources.tables import Warehouse, create_table, table_exists
from warestar.specs import ENTITIES
from warestar.streaming.folder_watch import start_folder_watch


def load_folder(spark: SparkSession, folder: str, warehouse: Warehouse) -> DataFrame:
    """Load every new, well-formed file under ``folder`` into the warehouse's RAW
    tables, and report each file.

    One row per file: its path and size, entity, status (``loaded``,
    ``rejected``, or ``skipped`` when loaded before), and, over the RAW rows it
    added, their number, empty fields and the length of all text.
    """
    for name, entity in ENTITIES.items():
        if not table_exists(spark, warehouse.raw(name)):
            create_table(spark, warehouse.raw(name), entity.raw_schema)
    load = new_load("folder")
    staged = read_stage_folder(spark, folder, warehouse.path("loads", load, "read"))
    status = load_new_versions(spark, staged, warehouse, load, origin="folder")
    version = ["file_path", "file_modified"]
    sizes = staged.select(*version, "file_size").distinct()
    added = reduce(DataFrame.unionByName, [_measured(read_raw(spark, warehouse.raw(n), e), e)
                                           for n, e in ENTITIES.items()])
    loaded = F.col("status") == F.lit("loaded")
    measures = [F.when(loaded, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(c)
                for c in ("null_fields", "text_length")]
    return (status.join(sizes, version).join(added, version, "left")
            .select("file_path", "file_size", "entity", "status", "rows_loaded", *measures))


def _measured(raw: DataFrame, entity) -> DataFrame:
    """Empty fields and text length of the RAW rows of each file version."""
    empty = reduce(lambda a, b: a + b, [F.col(c.name).isNull().cast("long") for c in entity.columns])
    text = reduce(lambda a, b: a + b, [F.coalesce(F.length(c.name), F.lit(0)).cast("long")
                                       for c in entity.columns if c.raw_type == "string"])
    return (raw.groupBy(F.col("src_file").alias("file_path"), F.col("src_modified").alias("file_modified"))
            .agg(F.sum(empty).alias("null_fields"), F.sum(text).alias("text_length")))


def folder_to_dashboard(spark: SparkSession, folder: str, raw_dir: str, warehouse: Warehouse) -> DataFrame:
    """Carry what was dropped into ``folder`` since the last call through RAW and CORE,
    and return the dashboard over all of CORE, as a view that is read on demand.

    Files under new names come through the folder's stream.  It takes each name once,
    so newer versions of known files are loaded beside it; the ledger keeps both from
    loading a version twice.  A call that was stopped is simply made again.
    """
    enter_landed(spark, raw_dir, warehouse)
    start_folder_watch(spark, folder, warehouse).awaitTermination()
    load_folder(spark, folder, warehouse)
    cleanse_streams(spark, raw_dir, warehouse)
    core = core_of(spark, warehouse)
    return register_dashboard(build_table("fact", core), build_table("dim_nation", core))
