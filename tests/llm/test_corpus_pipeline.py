"""Steps of the corpus pipeline on small made-up documents."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from warestar.llm.queries import document_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, rows):
    return spark.createDataFrame([(k, text, lang, "s", len(text or "")) for k, text, lang in rows], SCHEMA)


def test_repeated_rows_are_mixed_as_often_as_they_stand(spark, tmp_path):
    docs = table(spark, [(1, "a b c", "en")] * 5 + [(2, "d e", "en"), (3, "a  b c", "en")])
    left = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == [(1, "a b c"), (2, "d e")]
    mixed = Counter(r["doc_id"] for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect())
    assert 5 <= mixed[1] <= 10 and mixed[2] <= 2
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_mix(spark, str(tmp_path)).collect()
    assert len(rows) == 7 and all(r["taken"] <= 2 * r["size"] for r in rows)


def test_unlabelled_documents_with_letters_stay(spark):
    docs = table(spark, [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "é", None)])
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_only_wanted_languages_stay_and_missing_labels_are_filled_in(spark):
    english, german = "the quick brown fox and the lazy dog ", "der schnelle braune Fuchs und der faule Hund "
    docs = table(spark, [(k, english * (k + 1), "en") for k in range(5)] + [(k, german * k, "de") for k in range(5, 10)]
                 + [(10, english, None), (11, german + "und", None), (12, "12 34", "en"), (13, None, "de"), (14, german, "en")])
    docs = docs.withColumns({"lang_pred": F.lit(1), "score": F.lit(2), "odd name": F.lit(3)})
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert found.columns == docs.columns
    rows = {r["doc_id"]: r for r in found.collect()}
    assert sorted(rows) == [*range(12), 14] and (rows[10]["lang"], rows[11]["lang"], rows[14]["lang"]) == ("en", "de", "en")
    assert all((r["lang_pred"], r["score"], r["odd name"]) == (1, 2, 3) for r in rows.values())
    german_only = corpus_pipeline.keep_known_languages(spark, docs, "", wanted=["de"]).collect()
    assert sorted(r["doc_id"] for r in german_only) == [*range(5, 10), 11, 14]
    assert corpus_pipeline.keep_known_languages(spark, docs, "", wanted=[]).collect() == []


def test_documents_without_an_id_stay(spark):
    long = " ".join(f"w{k}" for k in range(100))
    docs = table(spark, [(None, "some words", "en"), (None, "other words", "en"), (None, long, "en"), (7, long + " end", "en"), (8, long + " fin", "en")])
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, "")
        assert docs.count() == 5
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r["text"] for r in left.collect()) == ["other words", "some words", long + " end"]
    assert {r["text"] for r in corpus_pipeline.mix_to_weights(spark, left, "").collect()} >= {"other words", "some words"}


def test_mix_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(k, "a b c", "s", k, k, k, k) for k in range(4)],
                                 "doc_id long, text string, source string, size int, slot int, first_word int, copy int")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    rows = mixed.collect()
    assert mixed.columns == docs.columns and rows and all(r["size"] == r["slot"] == r["first_word"] == r["copy"] == r["doc_id"] for r in rows)
