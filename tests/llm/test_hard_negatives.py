"""Hard negatives against a search through all products."""

from __future__ import annotations

import numpy as np
import pytest

from staffrate.llm.hard_negatives import LEAST, Bucket, candidates, mine_hard_negatives

SCHEMA = "id long, vector array<long>, label int, score string"


def by_all_products(rows, anchors, positives=5, negatives=3, band=(50, 95)):
    """Rows (id, vector, label), every product looked at."""
    width = max(len(v) for _, v, _ in rows)
    ids, labels = [i for i, _, _ in rows], [c for _, _, c in rows]
    vectors = np.array([[*v, *[0] * (width - len(v))] for _, v, _ in rows], dtype=object)
    found = set()
    for a in anchors:
        k = ids.index(a)
        scores = vectors @ vectors[k]
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[k] and ids[j] != a][:positives]:
            near = [j for j in order if labels[j] != labels[k] and band[0] * scores[p] <= 100 * scores[j] <= band[1] * scores[p]]
            found |= {(a, ids[p], r + 1, ids[n], scores[p], scores[n]) for r, n in enumerate(near[:negatives])}
    return found


def mined(spark, rows, block_rows=4096, **more):
    df = spark.createDataFrame([(i, v, c, "clash") for i, v, c in rows], SCHEMA).repartition(3)
    result = mine_hard_negatives(df, df.where("id % 10 = 0"), block_rows=block_rows, **more)
    return result, [tuple(r) for r in result.collect()]


@pytest.mark.parametrize("block_rows", [4096, 9])
def test_hard_negatives_by_all_products(spark, block_rows):
    rng = np.random.default_rng(3)
    centre = rng.integers(-60, 60, (4, 8))
    # Labels that mix within a cluster, lengths that differ, a vector that many rows share, and short vectors.
    rows = [(i, (centre[i % 4] * rng.integers(1, 4) + rng.integers(-20, 20, 8)).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    rows += [(i, rows[20][1], i % 2) for i in range(300, 380)]
    rows += [(380, [0] * 8, 1), (381, [], 1), (390, [5, 9], 0), (391, [9**9] * 8, 0), (392, [9**9] * 8, 1)]
    _, found = mined(spark, rows, block_rows)
    assert len(found) == len(set(found))
    assert set(found) == by_all_products(rows, range(0, 391, 10))


def test_hard_negatives_of_odd_tables(spark):
    assert mined(spark, [])[1] == []
    assert mined(spark, [(10, [1, 2], 0)])[1] == []
    rows = [(10, [4, 4], 0), (11, [4, 3], 0), (12, [3, 3], 1), (None, [3, 3], 1), (13, None, 1), (14, [3, 3], None)]
    result, found = mined(spark, rows)
    assert found == [(10, 11, 1, 12, 28, 24)]
    assert result.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert mined(spark, [*rows, *rows])[1] == found


def test_coordinate_ranges_lose_no_partner():
    import pyarrow as pa

    rng = np.random.default_rng(7)
    anchors = rng.integers(-50, 50, (20, 6))
    vectors = np.concatenate([anchors * 2 + rng.integers(-4, 4, anchors.shape) for _ in range(20)])
    bucket = lambda v: Bucket(pa.RecordBatch.from_pydict({"id": np.arange(len(v)), "label": np.zeros(len(v), int), "vector": v.tolist()}))
    scores = anchors @ vectors.T
    for rank, most in ((5, 1_000), (len(vectors), len(scores) * len(vectors))):
        least = np.sort(scores, axis=1)[:, -rank]
        found = [(r, c, s) for part in candidates(bucket(anchors), least, bucket(vectors)) for r, c, s in zip(*part, strict=True)]
        assert {(r, c, scores[r, c]) for r, c in zip(*np.nonzero(scores >= least[:, None]), strict=True)} == set(found)
        assert len(found) <= most
    assert sum(len(r) for r, _, _ in candidates(bucket(anchors), np.full(20, LEAST), bucket(vectors))) == scores.size
