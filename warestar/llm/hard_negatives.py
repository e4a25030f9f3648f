"""Hard negatives for contrastive training, by inner product.

For an anchor and one of its positives (its nearest rows of the same label), hard
negatives are the best rows of other labels whose score lies within a range of the
positive's.  Vectors are searched in buckets of similar length.  A score needed
then means a least cosine, and this limits each coordinate of a vector to a
range.  A bucket's coordinates are sorted, so that the ranges for the anchor's
largest coordinates give small sets of candidates; their intersection is verified
by exact scores.

Components are scaled and rounded down to whole numbers, which makes scores whole
numbers too: equal on every machine and in every order of adding up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.llm.stored import Workspace

#: Inner products of vectors up to this length are exact in double precision.
LONGEST = 1 << 26
#: Vectors in one bucket differ in length by at most this factor.
BUCKET_SPAN = 1.1
FOCUS = 4
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def feasible(part: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest coordinates that a unit vector may have whose cosine
    with another one is at least ``cosine``, given the other's coordinates."""
    reach = np.sqrt(np.maximum((1 - part ** 2) * (1 - cosine ** 2), 0))
    slack = 1e-9
    return (np.where(-part >= cosine, -1.0, part * cosine - reach) - slack,
            np.where(part >= cosine, 1.0, part * cosine + reach) + slack)


@dataclass
class Bucket:
    """Vectors of similar length, longest first, with sorted lists of their coordinates."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    longest: float
    #: Coordinates of the vectors at length 1, a list for each dimension; these lists
    #: in ascending order; and the vectors' places in that order.
    units: np.ndarray
    ordered: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Bucket:
        rows = _matrix(table)
        lengths = np.sqrt((rows * rows).sum(axis=1))
        first = np.lexsort((table["id"].to_numpy(), -lengths))
        rows, lengths = rows[first], lengths[first]
        units = np.ascontiguousarray((rows / np.maximum(lengths, 1)[:, None]).T)
        order = np.argsort(units, axis=1)
        return cls(table["id"].to_numpy()[first], table["label"].to_numpy()[first], rows, float(lengths[0]), units,
                   np.take_along_axis(units, order, axis=1), order)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | slice:
        """Places of all vectors whose score with ``anchor`` can reach ``least``."""
        size = math.sqrt(float(anchor @ anchor))
        if least <= 0 or not size:
            return slice(None)
        cosine = least / (size * self.longest) if self.longest else 2.0
        if cosine > 1 + 1e-9:
            return np.empty(0, np.int64)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        low, high = feasible(anchor[focus] / size, min(cosine, 1.0))
        lists = [(int(np.searchsorted(self.ordered[f], a)), int(np.searchsorted(self.ordered[f], b, "right")))
                 for f, a, b in zip(focus, low, high)]
        narrowest = min(range(len(lists)), key=lambda k: lists[k][1] - lists[k][0])
        found = self.order[focus[narrowest], slice(*lists[narrowest])]
        for k, f in enumerate(focus):
            if k != narrowest and lists[k][1] - lists[k][0] < len(self.ids):
                found = found[(self.units[f, found] >= low[k]) & (self.units[f, found] <= high[k])]
        return found


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).astype(np.float64)


def _best(ids: np.ndarray, scores: np.ndarray, take: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    kept = np.arange(len(ids)) if len(ids) <= take else np.flatnonzero(scores >= np.partition(scores, -take)[-take])
    return kept[np.lexsort((ids[kept], -scores[kept]))][:take]


def _search(take: int, same_label: bool, seeds: int = 512):
    """A function that finds, in one bucket, the best rows for each anchor and range.

    The longest vectors are scored first.  Where they fill a range, their worst
    score is the least that any other row must reach.
    """
    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(asked):
            bucket = Bucket.of(rows)
            anchors = zip(asked["id"].to_pylist(), asked["label"].to_pylist(), _matrix(asked), asked["ranges"].to_pylist())
            for anchor_id, label, anchor, ranges in anchors:
                allowed = (bucket.labels == label) & (bucket.ids != anchor_id) if same_label else bucket.labels != label
                early = (bucket.rows[:seeds] @ anchor)[allowed[:seeds]]
                least = math.inf
                for r in ranges:
                    known = early[(early >= r["low"]) & (early <= r["high"])]
                    least = min(least, np.partition(known, -take)[-take] if len(known) >= take else r["low"])
                places = bucket.candidates(anchor, least)
                places = np.arange(len(allowed))[places][allowed[places]]
                scores, ids = bucket.rows[places] @ anchor, bucket.ids[places]
                for r in ranges:
                    inside = np.flatnonzero((scores >= r["low"]) & (scores <= r["high"]))
                    best = inside[_best(ids[inside], scores[inside], take)]
                    found.append((np.full(len(best), anchor_id), np.full(len(best), r["positive_id"]),
                                  np.full(len(best), r["positive_score"]), ids[best], scores[best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "found_id", "score"), columns)))
    return search


def _blocks(rows: DataFrame, keys: list[str], limit: int, name: str) -> DataFrame:
    """How many blocks of about ``limit`` rows each group of ``rows`` needs."""
    return rows.groupBy(*keys).agg(F.ceil(F.count("*") / limit).alias(name))


def _search_all(work: Workspace, index: DataFrame, asked: DataFrame, take: int, same_label: bool, block_rows: int) -> DataFrame:
    """The ``take`` best rows for each anchor and range over all buckets.

    Anchors meet the rows of their ``pool``.  Rows of a pool and bucket are dealt out
    in blocks, and so are a pool's anchors, so no group grows with the input.
    """
    buckets = work.store(_blocks(index, ["pool", "bucket"], block_rows, "blocks"))
    parts = work.store(_blocks(asked, ["pool"], block_rows, "parts"))

    def numbers(end: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(end) - 1))

    def dealt(end: str):
        return F.pmod(F.xxhash64("id"), F.col(end))

    keys = ["pool", "bucket", "block", "part"]
    rows = (index.join(buckets, ["pool", "bucket"]).withColumn("block", dealt("blocks"))
            .join(parts, "pool").withColumn("part", numbers("parts")))
    anchors = (asked.join(parts, "pool").withColumn("part", dealt("parts"))
               .join(buckets, "pool").withColumn("block", numbers("blocks")))
    # Both sides derive from the same tables; new names for one keep their columns apart.
    anchors = anchors.toDF(*anchors.columns)
    found = work.store(rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(_search(take, same_label), FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: int = 256, block_rows: int = 16_384,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The best negatives for each anchor and each of its ``positives`` best positives.

    ``anchors`` has rows of ``vectors``, of which only the ids are read; both have
    integer ids and labels.  Components are multiplied by ``scale`` and rounded down;
    a score is their inner product.  A negative has another label than the anchor and
    a score of ``least_percent`` to ``most_percent`` of the positive's; so a positive
    with a score below 0 has none.  Higher scores come first, ties by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows take no part whose id, label or
    vector is NULL, whose vector holds NULL or non-finite numbers or has another length
    than most, or is, once scaled, longer than 2**26.  Of rows with the same id, the
    one with the greatest label and vector counts.  Other columns play no part.
    """
    work = Workspace(spark, "hard_negatives")
    common = (vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("dims")).count()
              .orderBy(F.desc("count"), "dims").first())
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * scale)
    usable = (F.size("vector") > 0) & (F.size("vector") == (common["dims"] if common else 0)) & F.forall("vector", lambda x: F.abs(x) < LONGEST)
    index = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), scaled.alias("vector"))
             .where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
             .groupBy("id").agg(F.max(F.struct("label", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector"))).alias("row"))
             .select("id", "row.*"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    index = work.store(index.withColumn("length", length).where(F.col("length") <= LONGEST)
                       .withColumn("bucket", F.floor(F.log(F.greatest("length", F.lit(1.0))) / math.log(BUCKET_SPAN))).drop("length"))
    asked = work.store(index.join(anchors.select(F.col(id_col).cast("long").alias("id")).distinct(), "id").drop("bucket"))

    any_score = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"),
                                 F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score")))
    best = work.store(_search_all(work, index.withColumn("pool", F.col("label")),
                                  asked.withColumn("pool", F.col("label")).withColumn("ranges", any_score),
                                  positives, True, block_rows).select("anchor_id", "found_id", "score"))
    wanted = best.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.expr(f"(score * {least_percent} + 99) div 100").cast("double").alias("low"),
        F.expr(f"score * {most_percent} div 100").cast("double").alias("high"),
        F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("ranges"))
    everywhere = F.lit(0).cast("long")
    found = _search_all(work, index.withColumn("pool", everywhere), asked.join(wanted, "id").withColumn("pool", everywhere),
                        negatives, False, block_rows)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
