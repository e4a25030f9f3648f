"""Benchmark passages against a plain search; all texts are made up."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from warestar.llm.decontaminate import decontaminated, find_contamination, hit_words
from warestar.llm.queries import document_contamination


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered) if w]


def searched(docs, items, width):
    windows = {}
    for item, passage in items:
        asked = words_of(passage)
        size = min(width, len(asked))
        for k in range(len(asked) - size + 1 if asked else 0):
            windows.setdefault(tuple(asked[k:k + size]), set()).add(str(item))
    found = {}
    for doc, text in docs:
        words, hit, named = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    named |= items_here
        found[doc] = (len(words), len(hit), sorted(named))
    return found


@pytest.mark.parametrize("max_windows", [1_000_000, 40])
def test_finds_every_passage(spark, max_windows):
    rng = random.Random(13)
    names = ["a", "B", "ça", "été", "Z9", "日本", "x"]

    def text(n):
        return "".join(rng.choice(names) + rng.choice([" ", ", ", "\n", "-", "\x00", "_"]) for _ in range(n))

    items = [(k, text(rng.choice([1, 3, 4, 6, 12]))) for k in range(30)] + [(30, None), (31, ""), (32, "?!"), (7, "b x b x b")]
    docs = [(k, text(rng.choice([0, 2, 5, 60, 400]))) for k in range(60)] + [(60, None), (61, "..."), (62, "É" * 300_000)]
    docs += [(63, "start " + items[5][1].upper() + "?end")]
    frame = spark.createDataFrame([(*d, 0, "") for d in docs], "doc_id long, text string, n_words int, window string")
    found = find_contamination(spark, frame, spark.createDataFrame(items, "item_id long, text string"), width=4,
                               max_windows=max_windows, keep_text=True)
    rows = found.withColumn("n_hit", hit_words(found["spans"])).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == searched(docs, items, 4)
    for r in rows:
        assert all(words_of(r["text"][s["start"]:s["end"]]) == words_of(r["text"])[s["first_word"]:s["end_word"]] for s in r["spans"])


def test_cuts_passages_and_drops_documents(spark):
    item = "which river flows through the old town of this land"
    docs = spark.createDataFrame([(1, f"Été: {item.title()}!! Then more words follow here, and these are many more than before."), (2, item),
                                  (3, "clean"), (4, None), (4, None)], "doc_id int, text string")
    items = spark.createDataFrame([("q1", item)], "item_id string, text string")
    kept = decontaminated(find_contamination(spark, docs, items, keep_text=True), drop_from=0.6)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "Été: !! Then more words follow here, and these are many more than before."), (3, "clean"), (4, None), (4, None)], key=str)
    assert [r["spans"] for r in find_contamination(spark, docs, items.limit(0)).collect()] == [[]] * 5
    assert find_contamination(spark, docs.limit(0), items).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_query(spark, data_dir, folder):
    docs, items = (pq.read_table(f"{data_dir}/{folder}/{name}.parquet").to_pylist() for name in ("documents", "benchmark"))
    want = searched([(d["doc_id"], d["text"]) for d in docs], [(i["item_id"], i["text"]) for i in items], 10)
    found = {r[0]: tuple(r)[1:] for r in document_contamination(spark, f"{data_dir}/{folder}").collect()}
    assert found == {k: (n, hit, len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), hit > 0)
                     for k, (n, hit, named) in want.items()}
