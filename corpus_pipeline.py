"""Prepare a corpus for training: from raw documents to token ids.

``STAGES`` names the steps in order.  Each takes (session, documents, folder of
the corpus tables) and returns a DataFrame, which is written as Parquet and read
again as the next step's documents.  ``run`` applies them all.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.bitmap import bloom_filter
from warestar.llm.exact_dedup import exact_duplicates
from warestar.llm.language_id import UNDETERMINED, fit_language_filter, has_letter, identify_language
from warestar.llm.ngram_join import near_duplicates
from warestar.llm.source_mix import WORD, mix_sources
from warestar.llm.queries import source_weights
from warestar.llm.stored import Workspace
from warestar.llm.tokenized import encode_documents, read_vocabulary


def _row() -> Column:
    """Tells rows apart by id and text, in the order of ids, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64("doc_id", "text").alias("hash"))


def _kept(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose ``_row`` is in the single column of ``rows``."""
    return keyed.join(rows.toDF("kept_row"), F.col("_row") == F.col("kept_row"), "left_semi")


def _once(work: Workspace, docs: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """One row of each ``key``; ``repeated`` has the keys that stand more than once.
    Only rows that may be repeated are moved."""
    may_repeat = bloom_filter(work, repeated)(F.col(key))
    return docs.where(~may_repeat).unionByName(docs.where(may_repeat).dropDuplicates([key]))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Keep documents in one of the ``wanted`` languages, by default in any that is known.

    The language is told from the text alone.  Where ``lang`` is NULL it is filled
    in.  Texts that are NULL or have no letter have no language and go.  Where no
    document is labelled there is no language to tell apart, and every text with a
    letter stays.
    """
    known = fit_language_filter(docs)
    if not known.languages:
        return docs.where(has_letter(F.col("text")))
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = identify_language(docs.select(others.alias("_others"), "text"), known, id_col="_others", with_text=True)
    fits = F.col("lang_pred").isin(*wanted) if wanted is not None else F.col("lang_pred") != UNDETERMINED
    columns = {c: F.col("doc_id")[c] for c in docs.columns if c != "text"}
    columns |= {"text": F.col("text"), "lang": F.coalesce(columns["lang"], F.col("lang_pred"))}
    return found.where(fits).select(*[columns[c].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts, once if its row is repeated."""
    work = Workspace(spark, "exact-copies")
    keyed = docs.withColumn("_row", _row())
    found = exact_duplicates(spark, keyed, id_col="_row").where("kept")
    kept = work.store(found.groupBy(F.col("doc_id").alias("kept_row")).count())
    left = _kept(keyed, kept.select("kept_row"))
    return _once(work, left, "_row", kept.where("count > 1").select("kept_row")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group linked by five-word shingles."""
    keyed = docs.withColumn("_row", _row())
    found = near_duplicates(spark, keyed.select(F.col("_row.hash").alias("doc_id"), "text")).select(F.col("doc_id").alias("hash"), "component_id")
    first = keyed.select("_row").join(found, F.col("_row.hash") == F.col("hash")).groupBy("component_id").agg(F.min("_row").alias("first"))
    return _kept(keyed, first.select("first")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.

    A document comes once per time that the mix takes it, in the order of the
    schedule.  Where a source reaches its target within a document, that copy
    holds only the words taken, joined by blanks.
    """
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    sized, _, mix = mix_sources(spark, keyed, source_weights(docs), id_col="_row")
    texts = _once(Workspace(spark, "mixed-texts"), keyed, "_row", sized.where("copy = 1").select("doc_id"))
    taken = (mix.groupBy("doc_id", "copy", "epoch").agg(F.min("slot").alias("slot"), F.min("first_word").alias("first_word"),
                                                F.max("end_word").alias("end_word"))
             .join(sized.select("doc_id", "copy", "size"), ["doc_id", "copy"]))
    # The documents may have columns of the same names.
    taken = taken.select(*[F.col(c).alias(f"_mix_{c}") for c in ("doc_id", "slot", "first_word", "end_word", "size")])
    first, end = F.col("_mix_first_word"), F.col("_mix_end_word")
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), first + 1, end - first)
    text = F.when((first == 0) & (end == F.col("_mix_size")), F.col("text")).otherwise(F.array_join(words, " "))
    mixed = texts.join(taken, F.col("_row") == F.col("_mix_doc_id")).withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return mixed.orderBy("_mix_slot", "doc_id").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(spark, docs, read_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir))
    return docs
