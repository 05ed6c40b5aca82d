"""The vectors with the largest inner products to given query vectors, exactly.

Vectors are quantised to whole numbers first, so scores are exact and ties are real ties.

The search walks down sorted lists, one for each dimension.  After ``r`` steps into every list (from
the top for positive query components, from the bottom for negative ones), a vector not met so
far can score no more than the sum of the products at depth ``r``.  A query is done as soon as
that bound lies below its k-th best score.  Every vector met is scored in full.

Vectors are dealt into shards and queries into blocks; each pair of a shard and a block is one
group, of a size that does not depend on the data, and returns the shard's best for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ship_package

SHARD_ROWS, BLOCK_ROWS = 8192, 16384
#: Queries scored at once.
QUERIES_AT_ONCE = 128


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width), np.int64)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties going to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    begin = np.searchsorted(query, query, "left")
    kept = np.arange(len(query)) - begin < k
    return query[kept], ids[kept], scores[kept]


class SortedLists:
    """Vectors with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def _products(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        vectors = self.vectors[rows]
        size = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
        # Doubles hold whole numbers exactly up to 2**53, and multiply much faster.
        if size < 2**53:
            return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
        return queries @ vectors.T

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Number of the query, id and score of each query's ``k`` best; ``own`` ids are passed over."""
        n, depth = len(self.ids), 0
        met, open_queries = np.zeros(n, bool), np.arange(len(queries))
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        while len(open_queries) and not met.all():
            before, depth = depth, min(n, max(k, 2 * depth))
            now = np.zeros(n, bool)
            now[self.order[before:depth]] = True
            now[self.order[n - depth : n - before]] = True
            new = np.flatnonzero(now & ~met)
            met |= now
            asked = queries[open_queries]
            scores = self._products(asked, new)
            other = own[open_queries, None] != self.ids[new]
            if len(new) > k + 1:
                # With the query's own vector among them, one more has to be looked at.
                other &= scores >= np.partition(scores, len(new) - k - 1, axis=1)[:, len(new) - k - 1, None]
            query, row = np.nonzero(other)
            best = _best(*(np.concatenate(x) for x in zip(best, (open_queries[query], self.ids[new[row]], scores[query, row]))), k)
            bound = np.where(asked > 0, asked * self.values[n - depth], asked * self.values[depth - 1]).sum(axis=1)
            count = np.bincount(best[0], minlength=len(queries))
            least = np.full(len(queries), np.iinfo(np.int64).max)
            np.minimum.at(least, best[0], best[2])
            # An equal score could still come with a smaller id.
            open_queries = open_queries[(count[open_queries] < k) | (least[open_queries] <= bound)]
        return best


def _search_group(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found = [tuple(np.zeros(0, np.int64) for _ in range(3))]
    if vectors.num_rows and queries.num_rows:
        width = max(int(np.max(t.column("levels").combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (vectors, queries))
        lists = SortedLists(vectors.column("id").to_numpy(), _matrix(vectors.column("levels"), width))
        own, asked = queries.column("id").to_numpy(), _matrix(queries.column("levels"), width)
        for begin in range(0, len(own), QUERIES_AT_ONCE):
            part = slice(begin, begin + QUERIES_AT_ONCE)
            query, ids, scores = lists.search(own[part], asked[part], k)
            found.append((own[part][query], ids, scores))
    return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["query_id", "id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest scores for every query.

    Each component ``x`` counts as ``floor(scale * x)``, and the score is the inner product of
    those numbers.  Returns ``query_id``, ``rank`` (from 1), the ``key`` column and ``score``; ties go
    to the smaller key.  Fewer than ``k`` rows come back if there are fewer candidates.  A row with
    the query's own key is no candidate; otherwise repeated vectors all count.  Rows with a NULL
    key or vector, or with NULL, infinite or NaN components, take no part on either side.  Missing
    last components count as 0.  Queries need unique keys.  Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    ship_package(vectors.sparkSession)

    def levels(df: DataFrame) -> DataFrame:
        whole = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        return df.where(F.col(key).isNotNull() & whole).select(
            F.col(key).cast("bigint").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("levels"))

    all_vectors, asked = levels(vectors), levels(queries)
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))

    def dealt(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        return df.select("id", "levels", F.pmod(F.xxhash64("id"), F.lit(own)).alias(names[0]),
                         F.explode(F.expr(f"sequence(0L, {other - 1}L)")).alias(names[1]))

    cells = ["shard", "block"]
    left = dealt(all_vectors, shards, query_blocks, ("shard", "block")).groupBy(*cells)
    right = dealt(asked, query_blocks, shards, ("block", "shard")).groupBy(*cells)
    found = left.cogroup(right).applyInArrow(lambda a, b: _search_group(a, b, k), "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
