"""Language identification with language-bitmask n-gram filters.

A bit-sliced Bloom filter holds, at each position, one bit per language.  The
AND of an n-gram's positions is the set of all languages that contain it, so a
text is compared with every language in one pass.  Per language, the hits are
counted and corrected for those that the filter gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warestar.llm.words import text_blocks

#: Texts are chosen by their hash modulo this: fine enough for a few of very many.
HASH_PARTS = 1 << 48
UNDETERMINED = "und"
N = 4
SLOTS_LOG2 = 19
HASHES = (0x9E3779B1, 0x85EBCA77)
PER_MASK = 64
#: An n-gram belongs to a language if it is at least this share of its n-grams,
#: so a language has at most 50,000 of them.
LEAST_SHARE = 1 / 50_000
#: ... and this share of what it is in the language where it is most common.
LEAST_OF_BEST = 0.1

#: ASCII letters in lower case, other ASCII characters as blanks, the rest kept.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageFilter:
    """``languages[l]`` is bit ``l % 64`` of ``masks[l // 64]``; ties go to the first one."""

    languages: list[str]
    masks: np.ndarray
    by_chance: np.ndarray


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of four bytes as integers, and which of them lie within one text."""
    x = _PLAIN[data]
    if len(x) < N:
        return np.empty(0, np.uint32), np.empty(0, bool)
    grams = x[:-3] | x[1:-2] << np.uint32(8) | x[2:-1] << np.uint32(16) | x[3:] << np.uint32(24)
    whole = np.ones(len(grams), bool)
    for back in range(1, N):
        at = bounds[1:-1] - back
        whole[at[(at >= 0) & (at < len(grams))]] = False
    return grams, whole


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [grams * np.uint32(h) >> np.uint32(32 - SLOTS_LOG2) for h in HASHES]


def sampled_part(rows: int, wanted: int) -> int:
    """How many of ``HASH_PARTS`` hash values choose about ``wanted`` of ``rows``."""
    return min(HASH_PARTS, -(-HASH_PARTS * wanted // rows))


def fit_language_filter(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        rows_per_language: int = 2000) -> LanguageFilter:
    """Learn the n-grams of each language from labelled texts.

    Uses about ``rows_per_language`` texts of each language, chosen by a hash of
    the text (all of them if there are fewer); copies of a text count once, rows
    with a NULL text or language are left out.  The filter grows by one row of masks per 64 languages.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    languages = list(counts)
    masks = np.zeros((-(-len(languages) // PER_MASK), 1 << SLOTS_LOG2),
                     np.min_scalar_type((1 << min(max(len(languages), 1), PER_MASK)) - 1))
    if not languages:
        return LanguageFilter([], masks, np.zeros(0))

    parts = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(sampled_part(n, rows_per_language)).cast("long"))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(HASH_PARTS)) < parts[F.col("lang")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            for row, data, bounds in text_blocks(batch.column("text")):
                grams, whole = _ngrams(data, bounds)
                of = np.repeat(langs[row: row + len(bounds) - 1], np.diff(bounds))[: len(grams)]
                for lang in np.unique(of):
                    found, n = np.unique(grams[whole & (of == lang)], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([str(lang)] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    grams = (rows.where(chosen).distinct().mapInArrow(count, "lang string, gram long, n long")
             .groupBy("gram", "lang").agg(F.sum("n").alias("n")))
    totals = {r["lang"]: r["n"] for r in grams.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    share = F.col("n") / F.create_map(*[F.lit(x) for pair in (totals or {"": 1}).items() for x in pair])[F.col("lang")]
    common = grams.withColumn("share", share).where(F.col("share") >= LEAST_SHARE).toPandas()
    common = common[common["share"] >= LEAST_OF_BEST * common.groupby("gram")["share"].transform("max")]
    for bit, lang in enumerate(languages):
        for slots in _slots(common.loc[common["lang"] == lang, "gram"].to_numpy(np.uint32)):
            masks[bit // PER_MASK, slots] |= masks.dtype.type(1 << bit % PER_MASK)
    filled = np.array([np.mean(masks[bit // PER_MASK] >> masks.dtype.type(bit % PER_MASK) & masks.dtype.type(1)) for bit in range(len(languages))])
    return LanguageFilter(languages, masks, filled ** len(HASHES))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, known: LanguageFilter, id_col: str = "doc_id", text_col: str = "text",
                      with_text: bool = False) -> DataFrame:
    """The language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the share of the text's
    n-grams that the language contains (0 to 1).  A text that is NULL or has no
    letter is ``und`` with score 0; one of fewer than four bytes gets the most
    frequent language with score 0.  One row per input row; other columns of
    ``docs`` play no part.  With ``with_text`` the text comes along as ``text``, so
    that a filter by language needs no join; ``id_col`` may be a struct.
    """
    masks, chance = docs.sparkSession.sparkContext.broadcast(known.masks), known.by_chance
    languages = known.languages
    schema = (StructType().add("doc_id", docs.schema[id_col].dataType).add("lang_pred", "string").add("score", "double"))
    if with_text:
        schema = schema.add("text", "string")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = masks.value
        for batch in batches:
            best, score = np.zeros(len(batch), int), np.zeros(len(batch))
            for row, data, bounds in text_blocks(batch.column("text")):
                grams, whole = _ngrams(data, bounds)
                if not len(grams) or not languages:
                    continue
                first, second = _slots(grams)
                total = np.maximum(np.diff(bounds) - N + 1, 1)
                share = np.empty((len(languages), len(total)))
                for bit in range(len(languages)):
                    if bit % PER_MASK == 0:
                        mask = table[bit // PER_MASK]
                        found = np.where(whole, mask[first] & mask[second], mask.dtype.type(0))
                    hits = np.concatenate([[0], np.cumsum(found >> table.dtype.type(bit % PER_MASK) & table.dtype.type(1), dtype=np.int64)])
                    share[bit] = np.diff(hits[np.minimum(bounds, len(grams))]) / total
                share = np.clip((share - chance[:, None]) / (1 - chance[:, None]), 0, 1)
                part = slice(row, row + len(total))
                best[part], score[part] = share.argmax(0), share.max(0)
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False)
            names = [languages[b] if known and languages else UNDETERMINED for b, known in zip(best, letters)]
            columns = {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(np.where(letters, score, 0.0))}
            yield pa.RecordBatch.from_pydict(columns | ({"text": batch.column("text")} if with_text else {}))

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), has_letter(F.col(text_col)).alias("has_letter"))
            .mapInArrow(identify, schema))
