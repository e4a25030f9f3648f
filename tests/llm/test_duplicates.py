"""Exact and near duplicates against brute force on small texts."""

import hashlib
import random
import re

import pytest

from warestar.llm.components import components
from warestar.llm.exact_dedup import exact_duplicates
from warestar.llm.ngram_join import near_duplicates
from warestar.llm.stored import Workspace

#: Columns whose names the operators also use inside.
SCHEMA = "doc_id long, text string, n int, digest string, kept int, n_chars int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 0, None) for i, t in texts], SCHEMA)


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingles(text, width):
    words = words_of(text)
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def brute_components(texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def edited_texts(seed):
    """Made-up documents: drifting near copies, exact copies, templates, short and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = ["", None, "   \t\n", "one", "ONE", "one two", "É é", "é é", "x" * 5000, " ".join(["same"] * 300)]
    for _ in range(8):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 120))]
        template = base[: len(base) * 9 // 10]
        for _ in range(14):
            if rng.random() < 0.6:
                base = list(base)
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", " \t "]).join(base))
            texts.append(" ".join(template + [rng.choice(vocabulary) for _ in range(len(base) - len(template))]))
    order = list(range(1000, 1000 + len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    texts = edited_texts(width)
    rows = near_duplicates(spark, table(spark, texts), width=width, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_components(texts, width, percent)
    assert len(rows) == len(texts)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark, table(spark, [])).collect() == []


def test_exact_duplicates_equal_brute_force(spark):
    texts = edited_texts(1) + [(1, "a  b"), (2, "a\tb"), (3, "a b "), (4, " "), (5, "\n\n"), (6, "a\u00a0b")]
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts}
    for hash_all in (True, False):
        rows = exact_duplicates(spark, table(spark, texts), hash_all=hash_all).collect()
        assert len(rows) == len(texts)
        for r in rows:
            same = [i for i in plain if plain[i] == plain[r["doc_id"]]]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(same), len(same), r["doc_id"] == min(same))
            if hash_all or len(same) > 1:
                assert r["text_sha256"] == hashlib.sha256(plain[r["doc_id"]].encode()).hexdigest()


def test_exact_duplicates_count_repeated_rows_and_take_none(spark):
    rows = exact_duplicates(spark, table(spark, [(1, "a"), (1, "a"), (2, None)])).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == [(1, 1, 2), (1, 1, 2), (2, 2, 1)]
    assert exact_duplicates(spark, table(spark, [])).collect() == []


def test_components_of_paths_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (300, 301), (301, 300)]
    found = components(Workspace(spark, "test"), spark.createDataFrame(links, "a long, b long")).collect()
    want = {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)} | {301: 300}
    assert {r["node"]: r["component"] for r in found if r["node"] != r["component"]} == want
