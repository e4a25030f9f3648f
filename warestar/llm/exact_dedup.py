"""Exact duplicates of whole texts, found by progressive refinement.

Lengths are counted first; texts of a repeated length are compared by the hash
of their first characters; only texts that repeat both have their whole content
hashed.  Each step passes on small rows, never texts, so a group holding a
third of all documents is counted where its rows lie and joined as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.bitmap import bloom_filter
from warestar.llm.stored import Workspace

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 64, hash_all: bool = False) -> DataFrame:
    """Which documents have the same text, white space aside.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id among
    equal texts), ``group_size``, ``kept`` and ``text_sha256``.  The hash is
    NULL for texts found unique before the last step, unless ``hash_all``.
    NULL and empty texts are equal to each other.  Other columns of ``docs``,
    whatever their names, play no part.  A repeated (id, text) row counts as
    another copy and has the same result.
    """
    work = Workspace(spark, "exact-duplicates")
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("plain"))
    length = F.length("plain").alias("n_chars")
    prefix = F.xxhash64(F.substring("plain", 1, prefix_chars)).alias("prefix_hash")

    sizes = work.store(texts.select(length, prefix))
    repeated_length = sizes.groupBy("n_chars").count().where("count > 1")
    repeated_prefix = (sizes.join(repeated_length, "n_chars", "left_semi")
                       .groupBy("n_chars", "prefix_hash").count().where("count > 1"))
    may_repeat = bloom_filter(work, repeated_prefix.select(F.xxhash64("n_chars", "prefix_hash").alias("key")))

    survives = may_repeat(F.xxhash64(F.col("n_chars"), F.col("prefix_hash")))
    digest = F.sha2(F.col("plain").cast("binary"), 256)
    hashed = work.store(
        texts.select("doc_id", "plain", length, prefix).withColumn("survives", survives)
        .select("doc_id", "survives", (digest if hash_all else F.when(F.col("survives"), digest)).alias("text_sha256")))
    survivors, unique = hashed.where("survives"), hashed.where("not survives")
    groups = survivors.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = (survivors.join(groups, "text_sha256")
             .unionByName(unique.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})))
    return found.select("doc_id", "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")
