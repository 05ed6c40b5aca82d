"""Largest inner products, compared with scoring every pair."""

import math

import numpy as np
import pytest

from tidewater.llm import top_products as tp

VECTORS = "vec_id bigint, embedding array<double>, score string, block int"


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def plain_search(vectors, queries, k, scale=256):
    levels = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors if i is not None and usable(v)]
    out = []
    for q, v in queries:
        if q is None or not usable(v):
            continue
        asked = [math.floor(scale * x) for x in v]
        scores = sorted((-sum(a * b for a, b in zip(asked, other)), i) for i, other in levels if i != q)[:k]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("seed", range(60))
def test_sorted_lists_find_the_best_with_many_ties(seed):
    rng = np.random.default_rng(seed)
    n, width, k = (int(rng.integers(1, high)) for high in (60, 5, 7))
    vectors, ids = rng.integers(-3, 4, (n, width)), rng.permutation(2 * n)[:n]
    queries, own = rng.integers(-3, 4, (4, width)), np.array([ids[0], -1, -2, -3])
    found = tp.SortedLists(ids, vectors).search(own, queries, k)
    expected = [(i, other, -s) for i in range(4)
                for s, other in sorted((-int(queries[i] @ v), int(j)) for j, v in zip(ids, vectors) if j != own[i])[:k]]
    assert list(zip(*(x.tolist() for x in found))) == expected


def test_search_over_several_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(tp, "SHARD_ROWS", 70)
    monkeypatch.setattr(tp, "BLOCK_ROWS", 9)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).round(2).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]
    rows += [(2000, None), (2001, []), (2002, [None, 1.0]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6), (2005, [1.0]), (None, [9.0] * 6), (5, rows[5][1])]
    queries = [r for r in rows if r[0] is not None and r[0] % 10 == 0 or r[0] in (7, 2001, 2003)]
    frame = lambda x: spark.createDataFrame([(*r, "x", 0) for r in x], VECTORS)
    found = tp.top_products(frame(rows), frame(queries), k=4)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(rows, queries, 4)


def test_large_components_stay_exact(spark):
    small = [(i, [float(2**26 + i), 1.0]) for i in range(8)]
    frame = spark.createDataFrame([(*r, "x", 0) for r in small], VECTORS)
    assert sorted(map(tuple, tp.top_products(frame, frame.where("vec_id = 3"), k=3, scale=8).collect())) == plain_search(small, small[3:4], 3, 8)


def test_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    some = spark.createDataFrame([(1, [1.0], "x", 0)], VECTORS)
    for vectors, queries in ((none, none), (some, none), (none, some), (some, some)):
        assert tp.top_products(vectors, queries).count() == 0
