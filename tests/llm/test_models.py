"""Language identification and toxicity on made-up texts, by held-out accuracy."""

import random

import numpy as np

from warestar.llm.language_id import HASH_PARTS, fit_language_filter, identify_language, sampled_part
from warestar.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = {"aa": ["the", "ing", "tion", "wh", "and"], "bb": ["sch", "ung", "keit", "der", "ein"], "cc": ["ção", "lha", "que", "ões", "dos"]}


def sentence(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(k, sentence(rng, lang), lang, 0.5) for k, lang in enumerate(list(SYLLABLES) * 40)]
    labelled = spark.createDataFrame(rows + [(900, None, "aa", 0.0), (901, "x", None, 0.0)], "doc_id long, text string, lang string, score double")
    known = fit_language_filter(labelled)
    assert sorted(known.languages) == ["aa", "bb", "cc"]
    unseen = [(k, sentence(rng, lang), lang) for k, lang in enumerate(list(SYLLABLES) * 10)]
    odd = [(100, None), (101, ""), (102, "123 ... !"), (103, "a"), (104, sentence(rng, "bb", 30_000)), (104, "é")]
    docs = spark.createDataFrame([(k, t, "never read") for k, t, _ in unseen] + [(*o, None) for o in odd], "doc_id long, text string, lang string")
    found = identify_language(docs, known).collect()
    assert len(found) == len(unseen) + len(odd)
    by_id = {r["doc_id"]: r for r in found}
    assert all(by_id[k]["lang_pred"] == lang for k, _, lang in unseen)
    assert [by_id[k]["lang_pred"] for k in (100, 101, 102)] == ["und"] * 3
    assert by_id[103]["lang_pred"] in known.languages and by_id[104]["lang_pred"] in known.languages
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_without_labels_or_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    known = fit_language_filter(empty)
    assert known.languages == []
    assert identify_language(empty, known).collect() == []
    assert identify_language(spark.createDataFrame([(1, "text")], "doc_id long, text string"), known).first()["lang_pred"] == "und"


def test_toxicity_of_unseen_texts(spark):
    """The insults are made up: a stem with many endings."""
    rng = random.Random(6)

    def text(label, n=80):
        words = sentence(rng, "aa", n).split()
        for _ in range(4 * label):
            words.insert(rng.randrange(len(words)), "zorgu" + rng.choice(SYLLABLES["aa"]))
        return " ".join(words)

    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(800)]
    docs = spark.createDataFrame([(k, t, 7) for k, t, _ in rows] + [(900, None, 7), (901, "", 7)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows[:600]] + [(None, 1), (901, None), (5000, 1)], "doc_id long, toxic int")
    weights = fit_toxicity(docs, labels)
    assert np.array_equal(weights, fit_toxicity(docs, labels))
    assert 0 < np.count_nonzero(weights) < 5000
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs, weights).collect()}
    assert len(found) == len(rows) + 2 and all(0 <= s <= 1 for s in found.values())
    assert found[900] == found[901]
    right = [(found[k] >= 0.3) == bool(y) for k, _, y in rows[600:]]
    assert np.mean(right) > 0.97


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    weights = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, weights).first()["score"] == 0.5
    assert score_toxicity(docs.limit(0), weights).collect() == []


def test_more_languages_than_bits_in_a_mask(spark):
    """Made-up languages, each with words of its own."""
    rng = random.Random(6)
    words = {f"l{k:03d}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for k in range(150)}
    docs = spark.createDataFrame([(k, " ".join(rng.choices(own, k=30)), lang) for k, (lang, own) in enumerate(list(words.items()) * 4)],
                                 "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs, fit_language_filter(docs)).collect()}
    assert all(found[r["doc_id"]] == r["lang"] for r in docs.collect())


def test_language_sample_reaches_every_language():
    assert sampled_part(5_000_000_000, 2000) > 0
    assert sampled_part(10, 2000) == sampled_part(2000, 2000) == HASH_PARTS
    assert abs(sampled_part(40_000_000, 2000) / HASH_PARTS * 40_000_000 - 2000) < 1
