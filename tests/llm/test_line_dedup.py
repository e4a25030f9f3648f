"""Repeated passages on small made-up documents."""

import random

import numpy as np

from warestar.llm.line_dedup import remove_repeated_chunks, repeated_lines, without_lines


def by_hand(docs, least_words):
    """Line by line and word by word in plain Python: what stands earlier, in runs of enough words."""
    seen, left = {}, {}
    places = [(d, k, n, tuple(lines[k:k + n])) for d, text in docs for lines in [(text or "").split("\n")] for k in range(len(lines))
              for n in (1, 2) if k + n <= len(lines) and len(" ".join(lines[k:k + n]).split()) >= (1 if n == 2 else least_words)]
    for d, k, _, chunk in sorted(places):
        seen.setdefault(chunk, (d, k))
    words = {d: (text or "").split() for d, text in docs}
    passages = [(d, k, tuple(own[k:k + least_words])) for d, own in sorted(words.items()) for k in range(len(own) - least_words + 1)]
    first = {}
    for d, k, passage in passages:
        first.setdefault(passage, (d, k))
    for d, text in docs:
        runs = [(k, n) for own, k, n, chunk in places if own == d and seen[chunk] != (d, k)]
        spans = [(k, least_words) for own, k, passage in passages
                 if own == d and (first[passage][0] != d or k - first[passage][1] >= least_words)]
        left[d] = without_lines(text, runs, least_words, spans) if text else (text, 0)
    return left


def test_repeated_passage_goes_and_the_rest_stays(spark):
    passage = [f"shared line {k}" for k in range(20)]
    texts = ["\n".join([f"own {d} {k}" for k in range(d + 3)] + passage + [f"end {d} {k}" for k in range(5)]) for d in range(6)]
    rows = list(enumerate(texts + [None, "", "single", "single", "\n\n\n", "a\nb", "a\nb"]))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, first int")
    found = {r["doc_id"]: r for r in remove_repeated_chunks(spark, docs).collect()}
    assert len(found) == len(rows) and found[0]["text"] == texts[0]
    for d in range(1, 6):
        assert found[d]["text"].split("\n") == [x for x in texts[d].split("\n") if x not in passage]
        assert found[d]["removed_lines"] == 20
    assert all(found[k]["text"] == text for k, text in rows[6:])
    assert remove_repeated_chunks(spark, docs.limit(0)).collect() == []


def test_random_lines_match_plain_python(spark):
    rng = random.Random(4)
    lines = [" ".join(rng.choice(["é", "b", "cc"]) for _ in range(rng.choice([0, 1, 3, 4, 9]))) for _ in range(40)]
    docs = [(d, "\n".join(rng.choice(lines) for _ in range(rng.choice([0, 1, 2, 5, 30])))) for d in range(80)] + [(99, None)]
    found = remove_repeated_chunks(spark, spark.createDataFrame(docs, "doc_id long, text string"), least_words=8).collect()
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found} == by_hand(docs, 8)


def test_passages_within_lines_go_to_their_true_ends(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    texts = [f"a b {passage} c", f"d {passage} e f\ng", f"h\ni {passage.replace(' w30 ', chr(10) + 'w30 ')} j", "same " * 300,
             f"k {passage[:len(passage) // 2]} l", "x " + "y z " * 80 + "same " * 70 + "end"]
    found = remove_repeated_chunks(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["text"] for r in sorted(found)] == [
        texts[0], "d e f\ng", "h\ni j", "same " * 50, texts[4], "x " + "y z " * 25 + "end"]


def test_random_words_match_plain_python(spark):
    rng = random.Random(5)
    pool = [[rng.choice("abcdefgh") for _ in range(rng.randint(5, 60))] for _ in range(25)]
    docs = [(d, "".join(w + rng.choice("     \n") for _ in range(rng.randint(0, 6)) for own in [rng.choice(pool)]
                        for w in own[rng.randrange(5):rng.randint(5, 60)])) for d in range(120)]
    found = remove_repeated_chunks(spark, spark.createDataFrame(docs, "doc_id long, text string"), least_words=12).collect()
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found} == by_hand(docs, 12)


def test_repeated_rows_and_ids_keep_their_texts(spark):
    long = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, long), (1, long), (1, "other\n" + long), (2, "x\n" + long), (None, "y")], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["text"]) for r in remove_repeated_chunks(spark, docs).collect())
    assert found == [(0, "y"), (1, long), (1, long), (1, "other"), (2, "x")]


def test_runs_under_the_least_words_stay():
    assert without_lines("a b\nc\nd e f", [(0, 2)], 4) == ("a b\nc\nd e f", 0)
    assert without_lines("a b\nc\nd e f", np.array([(0, 2)], np.int32), 3) == ("d e f", 2)


def test_lines_that_share_a_hash_by_chance_stay(spark):
    rows = [(1, 1, 0, 2, 7, b"a\nb"), (2, 2, 3, 2, 7, b"a\nb"), (3, 3, 0, 2, 8, b"a\nb"), (4, 4, 0, 2, 8, b"other")]
    lines = spark.createDataFrame(rows, "doc_id long, row long, first int, size int, digest long, chunk binary")
    assert [tuple(r) for r in repeated_lines(lines).collect()] == [(2, 3, 2)]
