"""RAW tables: the given landing tables plus loads appended by this warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.sources.tables import join_path, read_tables
from warestar.specs import ENTITIES, Entity


def raw_table_path(base_dir: str, entity: Entity | str) -> str:
    """Location of an entity's RAW table in a folder of ``raw_<entity>.parquet``."""
    name = entity if isinstance(entity, str) else entity.name
    return join_path(base_dir, f"raw_{name}.parquet")


def read_raw(spark: SparkSession, paths: str | list[str], entity: Entity) -> DataFrame:
    """A RAW table with its declared schema; several locations form one table."""
    if isinstance(paths, str):
        paths = [paths]
    return read_tables(spark, list(paths), entity.raw_schema)


def read_all_raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Every entity's RAW table from a folder of ``raw_<entity>.parquet``."""
    return {name: read_raw(spark, raw_table_path(base_dir, e), e)
            for name, e in ENTITIES.items()}


def utc_instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def loaded_before(raw: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """RAW as it stood before ``cutoff``: rows whose load time is earlier."""
    return raw.filter(F.col("loaded_at") < utc_instant(cutoff))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
