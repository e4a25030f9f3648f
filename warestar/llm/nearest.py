"""Approximate nearest neighbours with multiprobe p-stable hashing.

A hash table cuts the space of unit vectors into buckets by the positions of
their projections on a few random (normally distributed) directions.  A query
visits, in each table, its own bucket and the neighbouring ones most likely to
hold near vectors, judged by how close the query lies to their boundaries.
Candidates of all buckets are ranked by their exact cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.llm.stored import Workspace


@dataclass(frozen=True)
class Hashing:
    """Tables, projections per table (at most 4), bucket width and probes per table.

    Fewer projections, wider buckets and more probes find more and cost more.
    The defaults suit vectors whose neighbours are hardly nearer than the rest.
    """

    tables: int = 4
    projections: int = 3
    width: float = 1.5
    probes: int = 8
    seed: int = 7


def usable(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be compared, and these as rows of a matrix."""
    right = np.array(pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False))
    values = pc.fill_null(vectors.filter(pa.array(right)).flatten().cast(pa.float64()), np.nan)
    rows = values.to_numpy(zero_copy_only=False).reshape(-1, dims)
    good = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
    right[right] = good
    return np.flatnonzero(right), rows[good]


def _unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _bucket(cells: np.ndarray) -> np.ndarray:
    """One number for the cell numbers along the last axis."""
    return ((cells.astype(np.int64) & 0x7FFF) << (15 * np.arange(cells.shape[-1]))).sum(axis=-1)


def _hash(how: Hashing, dims: int, probes: int):
    """A function that lists (table, bucket, id, vector) for each vector."""
    rng = np.random.default_rng(how.seed)
    directions = rng.normal(size=(how.tables, dims, how.projections))
    shifts = rng.uniform(0, 1, (how.tables, how.projections))
    moves = np.array(list(itertools.product((-1, 0, 1), repeat=how.projections)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, rows = usable(batch.column("vector"), dims)
            if not len(kept):
                continue
            unit, own = _unit(rows), batch.take(pa.array(kept))
            for table in range(how.tables):
                place = unit @ directions[table] / how.width + shifts[table]
                cell = np.floor(place)
                inside = place - cell
                away = np.where(moves == 0, 0, np.where(moves < 0, inside[:, None], 1 - inside[:, None]))
                nearest = np.argsort((away ** 2).sum(axis=2), axis=1, kind="stable")[:, :probes]
                for k in range(nearest.shape[1]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(kept), table), pa.int32()), pa.array(_bucket(cell + moves[nearest[:, k]])),
                         own.column("id"), own.column("vector")], ["table", "bucket", "id", "vector"])
    return hashed


def _best_of(k: int, dims: int):
    """A function that ranks the candidates of one block for its queries."""
    def rank(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(candidates) and len(queries):
            _, rows = usable(candidates["vector"].combine_chunks(), dims)
            _, asked = usable(queries["vector"].combine_chunks(), dims)
            ids, asking = candidates["id"].to_numpy(), queries["id"].to_numpy()
            norms, rough = np.sqrt((rows * rows).sum(axis=1)), _unit(rows)
            for query, vector, near in zip(asking, asked, _unit(asked) @ rough.T):
                near[ids == query] = -np.inf
                least = np.partition(near, -k)[-k] if len(near) > k else -2.0
                at = np.flatnonzero(near >= max(least - 1e-9, -2.0))
                exact = (rows[at] * vector).sum(axis=1) / (norms[at] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[at], -exact))[:k]
                found.append((np.full(len(best), query), ids[at][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return rank


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5, how: Hashing = Hashing(),
                       block_rows: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query by cosine, as found.

    Both tables have unique integer ids; a row is not its own neighbour.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    cosine in double precision; ties go to the smaller id.  A query for which
    the buckets hold fewer than ``k`` rows is compared with all rows.  Vectors
    that are NULL, zero, of another length than most, or that hold NULL or
    non-finite numbers take no part.  A bucket's vectors and the queries for it
    are compared in blocks of about ``block_rows`` each, so one holding a third
    of all rows is spread out.
    """
    work = Workspace(spark, "nearest")
    common = (vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("dims")).count()
              .orderBy(F.desc("count"), "dims").first())
    dims = common["dims"] if common else 1
    schema = "table int, bucket long, id long, vector array<double>"

    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    index = rows(vectors).mapInArrow(_hash(how, dims, 1), schema)
    index = work.store(index.withColumn("vector", F.col("vector").cast("array<float>"))
                       if dict(vectors.dtypes)[vector_col] == "array<float>" else index)
    blocks = work.store(index.groupBy("table", "bucket").agg(F.ceil(F.count("*") / block_rows).alias("blocks")))
    index = (index.join(blocks, ["table", "bucket"])
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).drop("blocks"))

    def numbers(end: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(end) - 1))

    def search(asked: DataFrame) -> DataFrame:
        """Compare each block of vectors with each block of the queries that ask for its bucket."""
        groups = work.store(asked.groupBy("table", "bucket").agg(F.ceil(F.count("*") / block_rows).alias("parts")))
        spread = (asked.join(groups, ["table", "bucket"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
                  .withColumn("block", numbers("blocks")).drop("blocks", "parts"))
        asked_for = index.join(groups, ["table", "bucket"]).withColumn("part", numbers("parts")).drop("parts")
        keys = ["table", "bucket", "block", "part"]
        return work.store(asked_for.groupBy(*keys).cogroup(spread.groupBy(*keys))
                          .applyInArrow(_best_of(k, dims), "query_id long, vec_id long, score double"))

    probes = rows(queries).mapInArrow(_hash(how, dims, how.probes), schema)
    found = search(probes.join(blocks, ["table", "bucket"]))
    enough = found.select("query_id", "vec_id").distinct().groupBy("query_id").count().where(F.col("count") >= k)
    short = work.store(rows(queries).join(enough, F.col("id") == F.col("query_id"), "left_anti")
                       .mapInArrow(_hash(how, dims, 1), schema).where("table = 0").drop("bucket"))
    if not short.isEmpty():
        found = found.union(search(short.join(blocks, "table").select("table", "bucket", "id", "vector", "blocks")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
