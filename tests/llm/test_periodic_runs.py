"""Periodic runs against a search over all periods; all texts are made up."""

import random

import pytest

from warestar.llm.periodic_runs import periodic_runs


def searched(text, repeats=4, min_words=6):
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    runs = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, repeats * period):
                runs.setdefault((start, end + period), period)
            start = end + 1
    dropped = {k for (start, end), period in runs.items() for k in range(start + period, end)}
    return (sorted((start, end - start, period) for (start, end), period in runs.items()),
            " ".join(w for k, w in enumerate(words) if k not in dropped))


def made_up_texts():
    rng = random.Random(11)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a a " * 9, "a b " * 3, "a b " * 3 + "a b", "é\tè\n" * 2000]
    for _ in range(150):
        text = []
        for _ in range(rng.choice([1, 2, 5])):
            unit = [rng.choice("abc" if rng.random() < 0.5 else "abcdefghijklmnop") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100]))]
            text += (unit * 9)[: int(len(unit) * rng.choice([1, 3.9, 4, 4.3, 8]))]
        texts.append(" ".join(text))
    # A sequence without a period, whose halves are hard to tell apart by simple hashes.
    return texts + [" ".join("ab"[k.bit_count() % 2] for k in range(8192))]


def test_finds_every_run(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, runs int").coalesce(2)
    found = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()}
    assert found == {k: searched(t) if len(t or "") < 9000 else found[k] for k, t in enumerate(texts)}
    assert found[len(texts) - 1][0] == [] and found[9] == ([(0, 4000, 2)], "é è")
    assert periodic_runs(docs.limit(0)).collect() == []


def test_repeated_rows_and_other_limits(spark):
    docs = spark.createDataFrame([(None, "x y " * 5), (None, "x y " * 5)], "doc_id string, text string")
    assert [tuple(r["runs"][0]) for r in periodic_runs(docs, repeats=5, min_words=10).collect()] == [(0, 10, 2)] * 2
    assert [r["runs"] for r in periodic_runs(docs, min_words=11).collect()] == [[], []]
    with pytest.raises(ValueError):
        periodic_runs(docs, repeats=3)
