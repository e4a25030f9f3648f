"""Hard negatives against scores of all pairs."""

import math

import numpy as np
import pytest

from warestar.llm.hard_negatives import Bucket, hard_negatives


def searched(rows, anchors, positives=5, negatives=10):
    good = {k: (label, [math.floor(256 * x) for x in v]) for k, label, v in rows
            if label is not None and v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in anchors:
        if anchor not in good:
            continue
        own, vector = good[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), k, label) for k, (label, v) in good.items() if k != anchor)
        for score, positive, _ in [s for s in scores if s[2] == own][:positives]:
            near = [s for s in scores if s[2] != own and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            found += [(anchor, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [16_384, 100])
def test_equals_all_pairs(spark, block_rows):
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(6, 8))
    rows = []
    for k in range(700):
        vector = centres[k % 6] * rng.choice([0.2, 1, 3]) + rng.normal(size=8) * 0.3
        rows.append((k, int(rng.choice([k % 3, 0])), vector.astype(np.float32).tolist()))
    rows += [(700 + k, 1, rows[5][2]) for k in range(40)] + [rows[10]] * 3
    rows += [(800, None, rows[0][2]), (801, 1, None), (802, 1, [None] * 8), (803, 2, [math.nan] * 8), (804, 2, [math.inf] * 8),
             (805, 2, [1.0]), (806, 2, [0.0] * 8), (807, 9, rows[0][2])]
    vectors = spark.createDataFrame([(*r, 1, 1) for r in rows], "vec_id long, label int, embedding array<float>, bucket int, length int")
    anchors = [0, 5, 10, 33, 500, 703, 800, 801, 806, 807, 9999]
    found = hard_negatives(spark, vectors, spark.createDataFrame([(a,) for a in anchors], "vec_id long"), block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == searched(rows, anchors)
    assert hard_negatives(spark, vectors.limit(0), vectors).collect() == []


def test_coordinate_ranges_lose_nothing_and_prune():
    import pyarrow as pa

    rng = np.random.default_rng(3)
    rows = np.floor(256 * (np.eye(8)[rng.integers(0, 8, 3000)] + rng.normal(size=(3000, 8)) * 0.15))
    bucket = Bucket.of(pa.table({"id": np.arange(3000), "label": np.zeros(3000, int), "vector": pa.array(rows.astype(np.int32).tolist())}))
    for anchor in rows[:50]:
        scores = bucket.rows @ anchor
        least = np.partition(scores, -20)[-20]
        places = bucket.candidates(anchor, least)
        assert set(np.flatnonzero(scores >= least)) <= set(places.tolist()) and len(places) < 1000
