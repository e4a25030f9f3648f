"""Near duplicates: documents whose sets of word n-grams are almost the same.

The join is exact.  Each document's set is ordered from rare to frequent
n-grams.  Two sets of the wanted similarity then share one of the first few
("prefix") n-grams of both, so only those are joined:

1. count n-grams by hash range, for the order (64 K counts, whatever the input);
2. write each document's prefix, size and a profile of its set; documents with
   the same set continue as one;
3. per shared prefix n-gram, compare every document with the one in which that
   n-gram comes earliest: this links most large groups with few comparisons;
4. join the documents of different groups on their prefixes, with the length
   and positional filters in the join condition; each pair is compared once.

Documents that are already in one group are not compared again, so a group of
near copies costs about as many comparisons as it has members, not their square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.bitmap import bloom_filter
from warestar.llm.components import components
from warestar.llm.stored import Workspace
from warestar.llm.words import shingle_hashes, text_blocks, word_hashes

RANGES = 1 << 16
PROFILE_BINS = 256
MOST_IN_BIN = (1 << 15) - 1
_LOW = np.uint64((1 << 48) - 1)


def _range_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _count_ranges(width: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RANGES, np.int64)
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column("text")):
                shingles, _ = shingle_hashes(*word_hashes(data, bounds), width)
                total += np.bincount(_range_of(shingles), minlength=RANGES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["range", "n"])
    return count


def _ordered_sets(batches: Iterator[pa.RecordBatch], width: int, ranks: np.ndarray) -> Iterator[tuple]:
    """(id, set) of each document; sets sorted from rare to frequent.

    The hash range in a hash's upper bits is replaced by the range's rank, which
    keeps hashes distinct and makes numeric order the wanted one.
    """
    for batch in batches:
        ids = batch.column("doc_id")
        for row, data, bounds in text_blocks(batch.column("text")):
            shingles, firsts = shingle_hashes(*word_hashes(data, bounds), width)
            shingles = (ranks[_range_of(shingles)] << np.uint64(48)) | (shingles & _LOW)
            for k in range(len(bounds) - 1):
                yield ids[row + k], np.unique(shingles[firsts[k]: firsts[k + 1]])


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(x.nbytes for x in row if isinstance(x, np.ndarray))
        if size > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _prefixes(width: int, percent: int, ranks: np.ndarray) -> Callable:
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int32()), ("digest", pa.binary()),
                        ("profile", pa.list_(pa.int16())), ("prefix", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, members in _ordered_sets(batches, width, ranks):
                n = len(members)
                length = n - -(-percent * n // 100) + 1 if n else 0
                profile = np.bincount((members & np.uint64(PROFILE_BINS - 1)).astype(np.int64), minlength=PROFILE_BINS)
                yield (doc_id, n, hashlib.blake2b(members.tobytes(), digest_size=16).digest(),
                       np.minimum(profile, MOST_IN_BIN).astype(np.int16), members[:length].view(np.int64))
        return _batches(rows(), schema)
    return describe


def _whole_sets(width: int, ranks: np.ndarray) -> Callable:
    schema = pa.schema([("doc_id", pa.int64()), ("members", pa.list_(pa.int64()))])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((i, s.view(np.int64)) for i, s in _ordered_sets(batches, width, ranks)), schema)
    return collect


def _similar(shared: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether ``shared`` common members make two sets similar enough."""
    return shared * 100 >= (n + m - shared) * percent


class _Verifier:
    """Compares pairs of documents: profiles first, whole sets of what is left."""

    def __init__(self, work: Workspace, texts: DataFrame, sets: DataFrame, width: int, percent: int, ranks: np.ndarray):
        self.work, self.texts, self.width, self.percent, self.ranks = work, texts, width, percent, ranks
        self.profiles = sets.select("doc_id", "profile")

    def _with(self, pairs: DataFrame, facts: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            own = facts.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}"))
            pairs = pairs.join(own, side)
        return pairs

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (``a``, ``b``, with sizes ``n_a``, ``n_b``) that are similar."""
        # A full bin stands for any number.
        common = F.aggregate(F.zip_with("profile_a", "profile_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"),
                             lambda x, y: x + F.when(y == MOST_IN_BIN, F.lit(1 << 40)).otherwise(y.cast("long")))
        left = self.work.store(
            self._with(pairs.distinct(), self.profiles, "profile")
            .where(_similar(common, F.col("n_a"), F.col("n_b"), self.percent)).select("a", "b", "n_a", "n_b"))
        needed = left.select("a").union(left.select("b")).distinct()
        wanted = bloom_filter(self.work, needed)
        sets = self.work.store(
            self.texts.where(wanted(F.col("doc_id"))).join(needed.withColumnRenamed("a", "doc_id"), "doc_id", "left_semi")
            .mapInArrow(_whole_sets(self.width, self.ranks), "doc_id long, members array<long>"))
        shared = F.size(F.array_intersect("members_a", "members_b"))
        return self.work.store(self._with(left, sets, "members")
                               .where(_similar(shared, F.col("n_a"), F.col("n_b"), self.percent)).select("a", "b"))


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-equal sets of word n-grams.

    Two documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    A text with fewer words is one shingle; an empty or NULL text has none and
    links with nothing.  Ids are unique integers; a repeated row gives a
    repeated result.  Other columns of ``docs`` play no part.
    """
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counted = (texts.select("text").mapInArrow(_count_ranges(width), "range long, n long")
               .groupBy("range").agg(F.sum("n").alias("n")).collect())
    frequency = np.zeros(RANGES, np.int64)
    frequency[[r["range"] for r in counted]] = [r["n"] for r in counted]
    ranks = np.empty(RANGES, np.uint64)
    ranks[np.argsort(frequency, kind="stable")] = np.arange(RANGES, dtype=np.uint64)

    sets = work.store(texts.mapInArrow(
        _prefixes(width, percent, ranks),
        "doc_id long, n int, digest binary, profile array<short>, prefix array<long>"))
    classes = sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = classes.select(F.col("first_id").alias("doc_id"))
    entries = (sets.select("doc_id", "n", "prefix").join(first, "doc_id", "left_semi")
               .select("doc_id", "n", F.posexplode("prefix").alias("pos", "gram")))
    repeated = entries.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1")
    repeated = work.store(repeated.select("gram"))
    may_repeat = bloom_filter(work, repeated)
    entries = work.store(entries.where(may_repeat(F.col("gram"))).join(repeated, "gram", "left_semi"))

    def rest(n: str, pos: str) -> Column:
        return F.col(n) - F.col(pos)

    def possible(a: str, b: str) -> Column:
        """Length and positional filters for an n-gram that two sets share."""
        fewest, n, m = F.least(rest(f"n_{a}", f"pos_{a}"), rest(f"n_{b}", f"pos_{b}")), F.col(f"n_{a}"), F.col(f"n_{b}")
        return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & _similar(fewest, n, m, percent)

    def side(df: DataFrame, name: str, *more: str) -> DataFrame:
        return df.select("gram", F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"),
                         F.col("pos").alias(f"pos_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in more])

    verifier = _Verifier(work, texts, sets, width, percent, ranks)
    earliest = (entries.groupBy("gram").agg(F.min(F.struct((F.col("pos") / F.col("n")).alias("at"), "doc_id", "n", "pos")).alias("x"))
                .select("gram", "x.*"))
    pairs = (side(entries, "a").join(side(earliest, "b"), "gram").where((F.col("a") != F.col("b")) & possible("a", "b"))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                     F.when(F.col("a") < F.col("b"), F.col("n_a")).otherwise(F.col("n_b")).alias("n_a"),
                     F.when(F.col("a") < F.col("b"), F.col("n_b")).otherwise(F.col("n_a")).alias("n_b")))
    links = verifier.links(pairs)

    grouped = components(work, links)
    labelled = work.store(entries.join(grouped, F.col("doc_id") == F.col("node"), "left")
                          .select("gram", "doc_id", "n", "pos", F.coalesce("component", "doc_id").alias("component")))
    apart = labelled.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    labelled = labelled.join(apart.select("gram"), "gram", "left_semi")
    pairs = (side(labelled, "a", "component").join(side(labelled, "b", "component"), "gram")
             .where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b")) & possible("a", "b"))
             .select("a", "b", "n_a", "n_b"))
    links = links.union(verifier.links(pairs))

    members = (sets.where("n > 0").select("doc_id", "digest").join(classes, "digest")
               .join(components(work, links), F.col("first_id") == F.col("node"), "left")
               .select(F.col("doc_id").alias("member"), F.coalesce("component", "first_id").alias("component_id")))
    return work.finish(sets.select("doc_id", F.col("n").cast("long").alias("n_shingles"))
                       .join(members.distinct(), F.col("doc_id") == F.col("member"), "left")
                       .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
