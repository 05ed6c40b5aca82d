"""Near-duplicate embeddings by int8 tile products with rigorous error bounds.

Vectors are scaled to length one and quantised to int8 with a scale of their own; the
length of each quantisation error is kept.  The product of two quantised vectors is off by
no more than those lengths allow, so most pairs of a tile are ruled out by an int8 product,
and only rows and columns with a pair that might reach the threshold are multiplied in
double precision.  The links found are exact.

Equal vectors are one node with a number of copies.  The others are dealt evenly into
blocks; each pair of blocks is a tile for one task, which returns link counts and a
spanning forest of its links, never the pairs.  Comparing all with all costs the square of
the number of different vectors; memory stays that of two blocks.

Vectors that are NULL, zero, or hold a NULL or non-finite component link with nothing, and
vectors of different length do not link.  Rows that repeat a key are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import checkpointed, connected_components
from tidewater.session import ship_package

_STRIP = 512


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 levels of unit vectors, their scales, and the lengths of the errors made."""
    scale = np.abs(unit).max(1) / 127
    levels = np.rint(unit / scale[:, None]).astype(np.int8)
    return levels, scale, np.linalg.norm(unit - levels * scale[:, None], axis=1)


def tile_links(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``a`` and ``b`` whose cosine is at least ``least``."""
    length_a, length_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    levels_a, scale_a, error_a = quantise(a / length_a[:, None])
    levels_b, scale_b, error_b = quantise(b / length_b[:, None])
    # Sums of int8 products stay exact in single precision up to 1040 components.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    right = levels_b.astype(exact).T
    for at in range(0, len(a), _STRIP):
        rows = slice(at, at + _STRIP)
        about = (levels_a[rows].astype(exact) @ right) * (scale_a[rows, None] * scale_b)
        bound = about + error_a[rows, None] * (1 + error_b) + error_b + 1e-6
        i, j = np.nonzero(bound >= least)
        if len(i):
            some_i, at_i = np.unique(i, return_inverse=True)
            some_j, at_j = np.unique(j, return_inverse=True)
            cosine = (a[rows][some_i] @ b[some_j].T) / (length_a[rows][some_i, None] * length_b[some_j])
            linked = cosine[at_i, at_j] >= least
            yield i[linked] + at, j[linked]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` nodes reaches over the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_embeddings(vectors: DataFrame, embedding: str = "embedding", key: str = "vec_id", least: float = 0.95, block_rows: int = 4096) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` (smallest linked key) and ``kept`` of every row."""
    ship_package(vectors.sparkSession)
    value = F.col("embedding")
    usable = (F.size(value) > 0) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("key"), F.col(embedding).cast("array<double>").alias("embedding"))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("embedding")))
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    nodes = checkpointed(nodes.withColumn("width", F.size("embedding")))

    count = max(1, -(-nodes.count() // block_rows))
    dealt = nodes.withColumn("block", F.pmod("node", F.lit(count)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    tiles = dealt.select("width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "embedding")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        width, low, high = (k.as_py() for k in key)
        table = table.combine_chunks().sort_by([("block", "ascending"), ("node", "ascending")])
        values = table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        node, copies, n = table["node"].to_numpy(), table["copies"].to_numpy(), len(table)
        split = int(np.count_nonzero(table["block"].to_numpy() == low)) if low != high else 0
        found = list(tile_links(values[:split] if split or low != high else values, values[split:], least)) if n else []
        i = np.concatenate([x for x, _ in found]) if found else np.zeros(0, np.int64)
        j = np.concatenate([x for _, x in found]) + split if found else i
        if low == high:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "root": node[_roots(n, i, j)[some]]})

    found = tiles.groupBy("width", "low", "high").applyInArrow(compare, "node long, links long, root long")
    found = checkpointed(found)
    parts = connected_components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = rows.select("key", "node").join(nodes.select("node", "copies"), "node", "left").join(links, "node", "left").join(parts, "node", "left")
    placed = placed.withColumn("group", F.coalesce("component", "node"))
    names = placed.where("group is not null").groupBy("group").agg(F.min("key").alias("name"))
    named = placed.join(names, "group", "left").withColumn("component_id", F.coalesce("name", "key"))
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return named.select(F.col("key").alias(key), n_links.alias("n_links"), "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
