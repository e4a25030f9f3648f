"""Delimited text files in a stage folder, read as staged lines.

Only a line feed ends a line; quotes, blanks and carriage returns are data.  Files
whose name starts with ``_`` or ``.`` are skipped, as Spark does everywhere, and
an empty file has no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.sources.tables import read_table, write_table


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder as Spark names it in file paths, with its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def file_lines(spark: SparkSession, texts: DataFrame, folder: str) -> DataFrame:
    """Lines of text files under ``folder``, read in batch or as a stream, with their
    file's path (relative to the folder), modification time and size, and the block
    they were read in."""
    root = _qualified(spark, folder).rstrip("/") + "/"
    # Spark escapes blanks and the like in file paths, but leaves "+" as it is.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return texts.select(F.substring(path, len(root) + 1, 2**31 - 1).alias("file_path"),
                        F.col("_metadata.file_modification_time").alias("file_modified"),
                        F.col("_metadata.file_size").alias("file_size"),
                        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def numbered_lines(spark: SparkSession, lines: DataFrame, lines_path: str) -> DataFrame:
    """``file_lines`` of whole files with ``line_no`` (from 1) in place of the block.

    The lines are written to ``lines_path`` with their place in the block; adding the
    lines of the earlier blocks of the file gives the line number, so no file passes
    through one task.
    """
    write_table(lines.withColumn("place", F.monotonically_increasing_id()), lines_path)
    lines = read_table(spark, lines_path)
    version = ["file_path", "file_modified"]
    earlier = Window.partitionBy("_path", "_modified").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy(F.col("file_path").alias("_path"), F.col("file_modified").alias("_modified"), F.col("block").alias("_block"))
              .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
              .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))))
    same = ((F.col("file_path") == F.col("_path")) & (F.col("file_modified") == F.col("_modified"))
            & (F.col("block") == F.col("_block")))
    return lines.join(blocks, same).select(
        *version, "file_size", (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")


def read_stage_folder(spark: SparkSession, folder: str, lines_path: str) -> DataFrame:
    """One row per line of every file under ``folder``: ``file_path`` (relative to
    the folder), ``file_modified``, ``file_size``, ``line_no`` (from 1) and ``line``.

    Large files are read in blocks by many tasks.
    """
    texts = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return numbered_lines(spark, file_lines(spark, texts, folder), lines_path)
