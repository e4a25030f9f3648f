"""Staged delimited files: validation and loading into RAW.

A staged file version is one (``file_path``, ``file_modified``).  Its entity
comes from the file's base name.  Line 1 is a header; every other line is split
at the entity's delimiter with no quoting rule, so quotes are data and an empty
field is NULL.  A version loads at most once: it is skipped when the ledger of
loaded versions has it, and rejected as a whole when any of its lines is malformed.

Input is a DataFrame of staged lines with ``file_path``, ``file_modified``,
``file_size``, ``line_no`` (from 1) and ``line``: one row per line of every
staged file version, as the stage listing delivers them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.functions.text import integer_text, nullif_empty
from warestar.specs import ENTITIES, Entity

FIELD_COUNT = "field_count"
BAD_INTEGER = "bad_integer"
MISSING_REQUIRED = "missing_required"

STAGED_COLUMNS = "file_path string, file_modified timestamp, file_size long, line_no long, line string"

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"


def entity_of_path(path: Column) -> Column:
    """Entity name from the staged file's base name; NULL for other files."""
    base = F.element_at(F.split(path, "/"), -1)
    out = F.lit(None).cast("string")
    for e in ENTITIES.values():
        out = F.when(base == F.lit(e.file_name), F.lit(e.name)).otherwise(out)
    return out


def _entity_reason(fields: Column, e: Entity) -> Column:
    """The first fault of a split line of entity ``e``, or NULL."""
    def field(i: int) -> Column:
        return nullif_empty(fields.getItem(i))

    bad_int = [~integer_text(field(i))[1]
               for i, c in enumerate(e.columns) if c.raw_type == "long"]
    missing = [field(i).isNull() for i, c in enumerate(e.columns) if c.required]
    any_of = (lambda cs: reduce(lambda a, b: a | b, cs) if cs else F.lit(False))
    return (F.when(F.size(fields) != F.lit(len(e.columns)), F.lit(FIELD_COUNT))
            .when(any_of(bad_int), F.lit(BAD_INTEGER))
            .when(any_of(missing), F.lit(MISSING_REQUIRED)))


def split_by_entity(staged: DataFrame, path: str) -> None:
    """Write staged lines into one partition per entity, so that each entity's
    checks and loads read its own lines only."""
    staged.withColumn("entity", entity_of_path(F.col("file_path"))).write.mode("overwrite").partitionBy("entity").parquet(path)


def read_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Staged lines as ``split_by_entity`` wrote them."""
    return spark.read.schema(f"{STAGED_COLUMNS}, entity string").parquet(path)


def _of_file(staged: DataFrame, e: Entity) -> Column:
    """Lines of the staged files named after entity ``e``."""
    if "entity" in staged.columns:
        return F.col("entity").eqNullSafe(F.lit(e.name))
    path = F.col("file_path")
    return path.endswith("/" + e.file_name) | (path == F.lit(e.file_name))


def entity_lines(staged: DataFrame, e: Entity) -> DataFrame:
    """The part of ``parse_lines`` with the files of one entity."""
    delim = "," if e.delimiter == "," else r"\|"
    split = (staged.filter((F.col("line_no") > F.lit(1)) & _of_file(staged, e))
             .select(*[F.col(c) for c in staged.columns if c != "entity"], F.lit(e.name).alias("entity"),
                     F.split(F.col("line"), delim, -1).alias("fields")))
    return split.withColumn("reason", _entity_reason(F.col("fields"), e))


def parse_lines(staged: DataFrame) -> DataFrame:
    """Staged data lines with ``entity``, split ``fields`` and the ``reason``
    a line is malformed (NULL when it is fine).  Header lines are dropped.

    A line is malformed when its field count differs from the entity's RAW
    column count (``field_count``), else when an integer field is not a
    number (``bad_integer``), else when a required field is empty
    (``missing_required``).  A file of unknown name has no column count.
    Each entity's files are parsed by their own branch, so every branch
    compiles only its entity's checks.
    """
    parts = [entity_lines(staged, e) for e in ENTITIES.values()]
    known = reduce(lambda a, b: a | b, [_of_file(staged, e) for e in ENTITIES.values()])
    parts.append(staged.filter((F.col("line_no") > F.lit(1)) & ~known).select(
        *[F.col(c) for c in staged.columns if c != "entity"], F.lit(None).cast("string").alias("entity"),
        F.split(F.col("line"), r"\|", -1).alias("fields"),
        F.lit(FIELD_COUNT).alias("reason")))
    return reduce(DataFrame.unionByName, parts)


def malformed_lines(staged: DataFrame) -> DataFrame:
    """One row per malformed data line of any version, with the reason."""
    return (parse_lines(staged).filter(F.col("reason").isNotNull())
            .select("file_path", "file_modified", "line_no", "entity", "reason"))


def file_versions(staged: DataFrame) -> DataFrame:
    """One row per staged version with its entity, data lines and malformed lines."""
    parsed = parse_lines(staged)
    versions = staged.select("file_path", "file_modified").distinct()
    per_version = (parsed.groupBy("file_path", "file_modified")
                   .agg(F.count(F.lit(1)).alias("data_lines"),
                        F.count(F.col("reason")).alias("malformed")))
    # A version with only a header line has no data lines and loads nothing.
    return (versions.join(per_version, ["file_path", "file_modified"], "left")
            .select("file_path", "file_modified",
                    entity_of_path(F.col("file_path")).alias("entity"),
                    F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
                    F.coalesce("malformed", F.lit(0)).alias("malformed")))


def version_status(staged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Status of each staged version: ``skipped`` if ``loaded`` has its path and
    modification time, else ``rejected`` or ``loaded``, with ``rows_loaded`` (its data
    lines when loaded, else 0)."""
    versions = file_versions(staged)
    done = loaded.select("file_path", "file_modified").distinct().withColumn("_done", F.lit(True))
    status = (F.when(F.col("_done"), F.lit(SKIPPED))
              .when(F.col("malformed") > 0, F.lit(REJECTED))
              .when(F.col("entity").isNull(), F.lit(REJECTED))
              .otherwise(F.lit(LOADED)))
    return (versions.join(done, ["file_path", "file_modified"], "left")
            .select("file_path", "file_modified", "entity", status.alias("status"),
                    F.when(status == F.lit(LOADED), F.col("data_lines"))
                    .otherwise(F.lit(0)).cast("long").alias("rows_loaded")))


def typed_raw_rows(lines: DataFrame, entity: Entity, loaded_at: dt.datetime) -> DataFrame:
    """Split lines of one entity as RAW rows with load lineage and INSERT action."""
    cols = []
    for i, c in enumerate(entity.columns):
        text = nullif_empty(F.col("fields").getItem(i))
        value = integer_text(text)[0] if c.raw_type == "long" else text
        cols.append(value.cast(c.raw_spark_type).alias(c.name))
    return lines.select(
        *cols,
        F.col("file_path").alias("src_file"),
        F.col("file_modified").alias("src_modified"),
        F.lit(loaded_at).alias("loaded_at"),
        F.lit("INSERT").alias("change_action"))
