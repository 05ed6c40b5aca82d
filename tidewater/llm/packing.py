"""Conflict-constrained best-fit packing of texts into training windows.

Texts are packed longest first.  The open windows of a packing group are ordered by the
room they have left, and each carries two bitmaps: the sources and the groups of copies
it already holds.  A text goes to the tightest window with enough room that holds no copy
of it and fewer than ``per_source`` texts of its source; windows that conflict are passed
over until one fits, and only then a new window opens.  Texts longer than a window are
cut; their full pieces fill windows of their own and the remainder is packed.

Rows are dealt evenly into packing groups of about ``group_rows`` rows, each packed by
one task from lengths alone: texts are never shuffled, and a source or a group of copies
that holds a large part of all rows is spread over all packing groups.

Copies are rows with one value in the ``cluster`` column, such as a near-duplicate
component; a row without a value there is a copy of none.  If no such column is named,
copies are rows with the same text.

Lengths are UTF-8 bytes, the tokens of a byte-level model.  NULL and empty texts take no
room and get no window (``window`` and ``piece`` are NULL).  A NULL source is a source.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import checkpointed
from tidewater.session import ship_package


class OpenWindows:
    """Windows ordered by the room left, with the sources and copies each one holds."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.by_room: list[tuple[int, int]] = []
        self.sources: list[list[int]] = []
        self.copies: list[int] = []

    def open(self) -> int:
        self.sources.append([0] * self.per_source)
        self.copies.append(0)
        return len(self.copies) - 1

    def place(self, length: int, source: int, copy: int) -> int:
        """The window that takes a text; ``source`` and ``copy`` are bits, 0 for none."""
        at = bisect_left(self.by_room, (length, -1))
        last = self.per_source - 1
        while at < len(self.by_room):
            room, window = self.by_room[at]
            # The bitmap of the last level is set once a source has its full number of texts.
            if not (self.copies[window] & copy or self.sources[window][last] & source):
                del self.by_room[at]
                break
            at += 1
        else:
            room, window = self.capacity, self.open()
        levels = self.sources[window]
        level = next(k for k in range(self.per_source) if not levels[k] & source)
        levels[level] |= source
        self.copies[window] |= copy
        if room > length:
            insort(self.by_room, (room - length, window))
        return window


def pack_group(rows: pd.DataFrame, capacity: int, per_source: int) -> pd.DataFrame:
    """Pieces of one packing group: row, piece, start, length and window."""
    lengths = rows["length"].to_numpy(np.int64)
    source = pd.factorize(rows["source"], use_na_sentinel=False)[0]
    copy, kinds = pd.factorize(rows["copy"], use_na_sentinel=False)
    repeated = np.bincount(copy, minlength=len(kinds)) > 1
    bit = np.cumsum(repeated) - 1
    full = lengths // capacity
    rest = lengths % capacity
    windows = OpenWindows(capacity, per_source)
    piece_row, piece_no, piece_window = [], [], []
    for row in np.flatnonzero(full):
        for number in range(full[row]):
            piece_row.append(row)
            piece_no.append(number)
            piece_window.append(windows.open())
    for row in np.lexsort((rows["order"].to_numpy(), copy, -rest)):
        if rest[row]:
            piece_row.append(row)
            piece_no.append(full[row])
            own = 1 << int(bit[copy[row]]) if repeated[copy[row]] else 0
            piece_window.append(windows.place(int(rest[row]), 1 << int(source[row]), own))
    row, number = np.asarray(piece_row, np.int64), np.asarray(piece_no, np.int64)
    pieces = rows.iloc[row].drop(columns=["length", "source", "copy", "order"]).reset_index(drop=True)
    pieces["piece"] = number
    pieces["start"] = number * capacity
    pieces["length"] = np.minimum(lengths[row] - number * capacity, capacity)
    pieces["window"] = np.asarray(piece_window, np.int64)
    return pieces


def pack(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    capacity: int = 16384,
    per_source: int = 4,
    group_rows: int = 4096,
    cluster: str | None = None,
    length: str | None = None,
) -> DataFrame:
    """One row per piece of text: ``key``, ``piece``, ``start`` and ``length`` in bytes,
    and the ``window`` (unique over all packing groups) that holds it.

    ``cluster`` names the column that says which rows are copies of each other.  With it and
    ``length``, a column of lengths in bytes, the rows need not hold their texts.
    """
    ship_package(docs.sparkSession)
    order = F.monotonically_increasing_id()
    copy = F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster)).otherwise(order) if cluster else F.xxhash64(text)
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(length or F.octet_length(text), F.lit(0)).cast("long").alias("length"),
        F.col(source).cast("string").alias("source"),
        copy.alias("copy"),
        order.alias("order"),
    )
    # Texts are read once; all that follows needs their lengths only.
    rows = checkpointed(rows)
    groups = max(1, -(-rows.count() // group_rows))
    rows = rows.withColumn("packing_group", F.pmod(F.xxhash64("order"), F.lit(groups)))
    empty = rows.where("length = 0").select("key", *[F.lit(None).cast("long").alias(c) for c in ("piece", "start", "length", "window")])

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["packing_group"].iloc[0])
        pieces = pack_group(rows.drop(columns="packing_group"), capacity, per_source)
        pieces["window"] += group << 32
        return pieces

    schema = rows.select("key").schema
    for name in ("piece", "start", "length", "window"):
        schema = schema.add(name, "long")
    packed = rows.where("length > 0").groupBy("packing_group").applyInPandas(place, schema)
    return packed.unionByName(empty).withColumnRenamed("key", key)
