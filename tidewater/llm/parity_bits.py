"""Which sets of a crowded group can be similar at all, told by their parity bits.

Each element of a set flips one of its bits.  An element that only one of two sets has
changes one bit, so the number of differing bits never exceeds the number of elements in
which the sets differ.  Larger sets have more bits, in powers of two, and a wider row of
bits is folded to compare it with a narrower one.

Groups are cut into tiles of bounded size.  Only pairs that pass leave a tile, so a group
costs rows for its likely links, not for its pairs; the comparisons themselves still grow
with the square of a group, at a few machine words each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.textblocks import mix64

#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
TILE = 4096
_LEAST_BYTES, _MOST_BYTES = 8, 1024
_PAIRS_AT_ONCE = 1 << 18
_COMPARED_BYTES = 1 << 23


def _bits(shingles: np.ndarray) -> bytes:
    """The parity bits of a set: about eight for each of its elements, up to a fixed width."""
    size = min(max(_LEAST_BYTES, 1 << (len(shingles).bit_length() - 1)), _MOST_BYTES)
    place = mix64(shingles.astype(np.uint64)) & np.uint64(8 * size - 1)
    return np.packbits((np.bincount(place.astype(np.int64), minlength=8 * size) & 1).astype(bool)).tobytes()


def parity_bits(sets: DataFrame) -> DataFrame:
    """``node``, set size ``n`` and ``bits`` of sets given as packed 32-bit ``shingles``."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("shingles")]
            columns = [batch.column("node"), pa.array([len(x) for x in held], pa.int64()), pa.array([_bits(x) for x in held], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "n", "bits"])

    return sets.select("node", "shingles").mapInArrow(reduce, "node long, n long, bits binary")


def _most_differing(total: np.ndarray, width: int) -> np.ndarray:
    """Bits in which two linked sets of together ``total`` elements can differ.

    That is at most the number of elements in which they differ.  Where sets have many more
    elements than bits, flips cancel out, and the expected number plus seven standard
    deviations is a lower limit; a link exceeds it with a chance below 1e-11.
    """
    differ = total * (100 - PERCENT) / (100 + PERCENT)
    expected = width / 2 * (1 - np.exp(differ * math.log1p(-2 / width)))
    return np.minimum(differ + 1e-6, expected + 7 * math.sqrt(width) / 2)


def _tables(bits: pa.Array) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Width of each row of bits; per width, the rows that have it or are folded to it once
    (sets of similar sizes are no more than that apart), and where each of them stands."""
    size = np.array([len(x.as_buffer()) for x in bits], np.int64)
    found: dict[int, list] = {}
    for width in np.unique(size).tolist():
        here = np.flatnonzero(size == width)
        table = np.frombuffer(b"".join(bits[i].as_py() for i in here), np.uint64).reshape(len(here), -1)
        found.setdefault(width, []).append((here, table))
        if width > _LEAST_BYTES:
            half = table.shape[1] // 2
            found.setdefault(width // 2, []).append((here, table[:, :half] ^ table[:, half:]))
    tables = {}
    for width, parts in found.items():
        place = np.zeros(len(size), np.int64)
        here = np.concatenate([x for x, _ in parts])
        place[here] = np.arange(len(here))
        tables[width] = place, np.concatenate([x for _, x in parts])
    return size, tables


def _close_pairs(run: np.ndarray, rows: pa.Table, nearest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of the pairs of rows that share a tile (``run``, in order) and may be linked;
    with ``nearest``, each row only with the likeliest of the rows after it."""
    slot, other, part, n = (rows[c].to_numpy() for c in ("slot", "other", "part", "n"))
    size, tables = _tables(rows["bits"].combine_chunks())
    later = np.searchsorted(run, run, "right") - np.arange(len(run)) - 1
    before = np.concatenate([[0], np.cumsum(later)])
    begin = 0
    while begin < len(run):
        stop = max(begin + 1, int(np.searchsorted(before, before[begin] + _PAIRS_AT_ONCE, "right")) - 1)
        a = np.repeat(np.arange(begin, stop), later[begin:stop])
        b = a + 1 + np.arange(len(a)) - np.repeat(before[begin:stop] - before[begin], later[begin:stop])
        # Pairs within a slot have a tile of their own.
        wanted = (part[a] != part[b]) & ((slot[a] != slot[b]) | (slot[a] == other[a]))
        wanted &= 100 * np.minimum(n[a], n[b]) >= PERCENT * np.maximum(n[a], n[b])
        a, b = a[wanted], b[wanted]
        narrow = np.minimum(size[a], size[b])
        found = [(a[:0], b[:0], np.zeros(0, np.int64))]
        for width in np.unique(narrow).tolist():
            place, table = tables[width]
            x, y = a[narrow == width], b[narrow == width]
            step = max(1, _COMPARED_BYTES // width)
            for at in range(0, len(x), step):
                i, j = x[at : at + step], y[at : at + step]
                differing = np.bitwise_count(table[place[i]] ^ table[place[j]]).sum(1, dtype=np.int64)
                near = differing <= _most_differing(n[i] + n[j], 8 * width)
                found.append((i[near], j[near], differing[near]))
        a, b, differing = (np.concatenate(x) for x in zip(*found, strict=True))
        if nearest:
            order = np.lexsort((differing, a))
            order = order[np.unique(a[order], return_index=True)[1]]
            a, b = a[order], b[order]
        yield a, b
        begin = stop


def possible_links(members: DataFrame, nearest: bool = False, tile: int = TILE) -> DataFrame:
    """Pairs (``a`` < ``b``) of nodes that may be linked, of those that share a ``word`` and
    differ in ``part``; a pair can come once for each word it shares.  With ``nearest``, at
    most one pair for each row of a tile: the one whose bits differ least.

    ``members`` has ``word``, ``size`` (rows with that word), ``node``, ``part``, ``n`` and ``bits``.
    """
    slots = F.ceil(F.col("size") / tile).cast("int")
    dealt = members.withColumn("slot", F.pmod(F.hash("node"), slots))
    dealt = dealt.select("word", "node", "part", "n", "bits", "slot", F.explode(F.sequence(F.lit(0), slots - 1)).alias("other"))
    tiles = ["word", "low", "high"]
    dealt = dealt.withColumns({"low": F.least("slot", "other"), "high": F.greatest("slot", "other")})
    dealt = dealt.repartition(*tiles).sortWithinPartitions(*tiles)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain((b for b in batches if b.num_rows), [None]):
            if batch is not None:
                held.append(batch)
                last = batch.slice(batch.num_rows - 1)
                if all(held[0][c][0] == last[c][0] for c in tiles):
                    continue
            if not held:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = np.stack([rows[c].to_numpy() for c in tiles])
            run = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))])
            # The last tile may go on in the next batch.
            whole = len(run) if batch is None else int(np.searchsorted(run, run[-1]))
            node = rows["node"].to_numpy()
            for i, j in _close_pairs(run[:whole], rows.slice(0, whole), nearest):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[i], node[j])), pa.array(np.maximum(node[i], node[j]))], names=["a", "b"])
            held = rows.slice(whole).to_batches()

    return dealt.mapInArrow(meet, "a long, b long")
