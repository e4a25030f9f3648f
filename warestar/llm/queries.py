"""Whole-table jobs over the corpus tables in a folder.

Each job is a function of a session and the folder that holds
``documents.parquet`` and its companions, and returns a small row per document,
page or match: ids, counts and digests.  For texts, spans and token ids call the
operators themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.llm.decontaminate import find_contamination, hit_words
from warestar.llm.exact_dedup import exact_duplicates
from warestar.llm.language_id import fit_language_filter, identify_language
from warestar.llm.line_dedup import remove_repeated_chunks
from warestar.llm.nearest import nearest_neighbours
from warestar.llm.ngram_join import near_duplicates
from warestar.llm.personal_data import find_personal_data
from warestar.llm.source_mix import mix_sources
from warestar.llm.tokenized import encode_documents, read_vocabulary
from warestar.llm.toxicity import fit_toxicity, score_toxicity
from warestar.llm.url_filter import judge_urls
from warestar.sources.tables import join_path

TOXIC_FROM = 0.3
BASE_KINDS = ("email", "ip", "card", "phone")
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents kept from all learning, to measure models on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which of them stays."""
    return exact_duplicates(spark, _table(spark, folder, "documents"), hash_all=True)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(spark, vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return remove_repeated_chunks(spark, _table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = _table(spark, folder, "documents")
    known = fit_language_filter(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, known).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nearly equal sets of four-word shingles."""
    return near_duplicates(spark, _table(spark, folder, "documents"), width=4, percent=85)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules let through."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(spark, _table(spark, folder, "pages"), rules)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources in order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn("weight", F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), place % 3))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = _table(spark, folder, "documents")
    sized, sources, mix = mix_sources(spark, docs, source_weights(docs))
    taken = mix.groupBy(F.col("doc_id").alias("mixed_id"), F.col("copy").alias("mixed_copy")).agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    sources = sources.select(F.col("source").alias("named"), F.col("size").alias("source_size"), "target")
    return (sized.join(sources, F.col("source").eqNullSafe(F.col("named")))
            .join(taken, F.col("doc_id").eqNullSafe(F.col("mixed_id")) & (F.col("copy") == F.col("mixed_copy")), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    encoded = encode_documents(spark, _table(spark, folder, "documents"), read_vocabulary(), with_decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and of which."""
    found = find_contamination(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", hit_words(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
