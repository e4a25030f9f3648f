"""Byte-pair encoding and personal data on whole texts."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from warestar.llm.bpe import BytePairCodec
from warestar.llm.personal_data import find_personal_data, find_spans, passes_luhn, passes_mod97
from warestar.llm.tokenized import VOCABULARY, decoded, encode_documents, read_vocabulary

PARTS = ["a", "e", "t", "th", "he", "  ", " ", "\n", "é", "日本", "😀", "1", "12", "'s", "'", "--", "<|endoftext|>", "<|endof",
         "aaaa", "====", "\t", "İ", "x́", "\u00a0", "ing", " the", "AAAA", "00000", "\x00", "\x1c", "\u2003", "\r\n", "tion"]


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_encoding_equals_the_library(library):
    codec, rng = BytePairCodec(read_vocabulary()), random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 40)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids, repr(text)
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert codec.decode([ids[0] for ids in map(codec.encode, ["é"])]) == library.decode(codec.encode("é")[:1])


def test_documents_round_trip(spark, library):
    texts = ["", None, "plain text", "a" * 100_000, "word " * 20_000, "é\n\n  x"]
    docs = spark.createDataFrame([(k, t, [1]) for k, t in enumerate(texts + texts[2:3])], "doc_id long, text string, ids array<int>")
    encoded = encode_documents(spark, docs, read_vocabulary(), with_decoded=True)
    rows = encoded.withColumn("back", decoded(spark, F.col("ids"), read_vocabulary())).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(7))
    for r in rows:
        text = (texts + texts[2:3])[r["doc_id"]] or ""
        assert r["back"] == r["decoded"] == text and r["ids"] == library.encode(text, add_special_tokens=False).ids
    assert encode_documents(spark, docs.limit(0), read_vocabulary()).collect() == []


def base_spans(text):
    """The four basic kinds, by plain patterns."""
    def digits(s):
        return re.sub(r"\D", "", s)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (_, pattern, fits) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if fits(m.group()))


def test_personal_data_holds_every_basic_span(spark):
    """All addresses and numbers are made up."""
    rng = random.Random(4)
    parts = ["a.b@c.de", "@", "x@y", ".", "-", " ", "+1 (309) 555-1438", "4111 1111 1111 1111", "4746854058905903", "10.0.0.255", "1.2.3.4.5",
             "999.1.1.1", "7", "12", "+", "(", ")", "é", "😀", "mail", "\n", "%", "_", "42", "+49 30 1234567"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)] + ["9" * 60_000, "a" * 60_000, "+1" + " (" * 9000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    names = ["email", "ip", "card", "phone"]
    for r in rows:
        found = [(s["start"], names.index(s["kind"]), s["end"]) for s in r["spans"] if s["kind"] in names]
        text = texts[r["doc_id"]] or ""
        assert found == (base_spans(text) if len(text) < 5000 else []), text[:200]


def test_checksums_and_context(spark):
    """A public example account number and made-up phone numbers."""
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97("GB82WEST12345698765433")
    texts = ["iban GB82 WEST 1234 5698 7654 32.", "iban GB82 WEST 1234 5698 7654 33.", "call 309-555-1438 now", "part 309-555-1438 now"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["spans"]] for r in rows] == [["iban"], [], ["local_phone"], []]


def test_account_numbers_before_other_words_and_numbers():
    """Public example account numbers."""
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text, accounts in [(f"{german} BIC COBADEFFXXX", [german]), (f"{german} {british}", [german, british]), (f"{british} 12 {german}", [british, german]),
                           (f"AB12 {german} X", [german]), (f"{german[:-1]}1 BIC", [])]:
        assert [text[start:end] for kind, start, end, _ in find_spans(text) if kind == "iban"] == accounts
