"""CORE as cleansed RAW.

CORE X is the cleansing of every INSERT row of RAW X.  ``core_tables`` derives
it lazily, for a job that reads CORE once; as every field is checked, the RAW
scan reads all columns.  ``materialize_core`` writes it once as tables (with each row's RAW load
time) for jobs that read CORE many times or replay history: replaying RAW as
it stood before a load time is then a filter on ``loaded_at`` over written
CORE, not a second cleansing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.concurrency import run_concurrently
from warestar.operators.cleanse import cleanse
from warestar.sources.raw import loaded_before, read_all_raw, utc_date, utc_instant
from warestar.sources.tables import Warehouse, read_table, write_table
from warestar.specs import ENTITIES

def raw_tables(spark: SparkSession, raw_dir: str,
               cutoff: str | dt.datetime | None = None) -> dict[str, DataFrame]:
    raws = read_all_raw(spark, raw_dir)
    if cutoff is not None:
        raws = {k: loaded_before(v, cutoff) for k, v in raws.items()}
    return raws


def core_from_raw(raws: dict[str, DataFrame], keep: list[str] | None = None) -> dict[str, DataFrame]:
    """CORE tables cleansed from RAW tables keyed by entity name."""
    return {k: cleanse(v, ENTITIES[k], keep=keep) for k, v in raws.items()}


def core_tables(spark: SparkSession, raw_dir: str, cutoff: str | dt.datetime | None = None,
                keep: list[str] | None = None) -> dict[str, DataFrame]:
    """CORE of every entity from the RAW tables in ``raw_dir``, lazily."""
    return core_from_raw(raw_tables(spark, raw_dir, cutoff), keep=keep)


def materialize_core(spark: SparkSession, raws: dict[str, DataFrame],
                     warehouse: Warehouse, keep: str = "loaded_at", ordered: bool = True) -> dict[str, DataFrame]:
    """Write CORE of every entity under ``warehouse`` with the time column
    ``keep`` of each RAW row, and return reads of the written tables.

    ``ordered`` sorts rows by it within files, so filters on it skip row groups; a job
    that always reads all of CORE does without."""
    def write(name: str, raw: DataFrame):
        rows = cleanse(raw, ENTITIES[name], keep=[keep])
        rows = rows.sortWithinPartitions(keep) if ordered else rows
        return lambda: write_table(rows, warehouse.core(name))

    run_concurrently({name: write(name, raw) for name, raw in raws.items()})
    return {name: read_table(spark, warehouse.core(name)) for name in raws}


def materialize_core_by_day(spark: SparkSession, raws: dict[str, DataFrame],
                            warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write CORE of every entity in one partition per ``load_date``, the UTC date of
    each RAW row's load: a day is then read, and its size known, by its files alone."""
    days = {name: cleanse(raw.withColumn("load_date", utc_date(F.col("loaded_at"))), ENTITIES[name], keep=["load_date"])
            for name, raw in raws.items()}
    run_concurrently({name: lambda rows=rows, path=warehouse.core(name): rows.write.partitionBy("load_date").parquet(path)
                      for name, rows in days.items()})
    return {name: spark.read.schema(rows.schema).parquet(warehouse.core(name)) for name, rows in days.items()}


def as_of(core: dict[str, DataFrame], cutoff: str | dt.datetime) -> dict[str, DataFrame]:
    """CORE rows whose RAW row was loaded before ``cutoff``."""
    return {k: v.filter(F.col("loaded_at") < utc_instant(cutoff)) for k, v in core.items()}


def since(core: dict[str, DataFrame], cutoff: str | dt.datetime) -> dict[str, DataFrame]:
    """The CORE rows that ``as_of`` leaves out."""
    return {k: v.filter(~F.coalesce(F.col("loaded_at") < utc_instant(cutoff), F.lit(False))) for k, v in core.items()}
