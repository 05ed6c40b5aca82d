"""Stretches of a text that repeat themselves with a fixed period, counted in words.

A *run* is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
identical) that is at least ``max(least_words, 2 * q)`` words long and that neither neighbouring
word extends.  Menus, tables of boilerplate and looping model output show up as runs; the collapsed
text keeps the first period of each run and drops the repeats.

For each period ``q`` the words ``q`` apart are compared at every ``q``-th position only: whatever
repeats for two periods has to agree at one of them.  The number of compared pairs is thus the
harmonic sum ``n/1 + n/2 + n/3 + ...``.  From each pair that agrees, the repetition is followed to both
sides by asking how many words two positions have in common (:class:`CommonExtensions`).

Texts are searched in blocks inside Arrow tasks; a task holds one block or one text, whichever is
larger, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.textblocks import TextBlock, blocks
from tidewater.session import ship_package

LEAST_WORDS = 12
#: Any two remainders modulo 7 reach this set together after the same number of steps.
COVER, PERIOD = np.array([1, 2, 4]), 7
#: Pairs of positions compared in one array pass.
PAIRS_AT_ONCE = 1 << 20

_IN_COVER = np.full(PERIOD, -1)
_IN_COVER[COVER] = np.arange(len(COVER))
#: Steps to the cover by remainder of the first position and distance to the second.
_STEPS = np.array([[next(s for s in range(PERIOD) if _IN_COVER[(a + s) % PERIOD] >= 0 and _IN_COVER[(a + d + s) % PERIOD] >= 0)
                    for d in range(PERIOD)] for a in range(PERIOD)])


def _dense(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Rank of each element in ``order``; elements with equal keys share one."""
    new = np.zeros(len(order), bool)
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


class CommonExtensions:
    """How many words two positions of a sequence have in common, for many pairs at once.

    Only the suffixes that start at positions of a difference cover are sorted.  Two positions
    reach the cover together after at most six words, which are compared one by one; from there the
    answer is the least common prefix between the two in sorted order, read from a sparse table.
    """

    def __init__(self, words: np.ndarray):
        """``words``: numbers from 0 to 2**31 - 2, one for each word."""
        self.size = len(words)
        self.words = np.concatenate([np.asarray(words, np.int64) + 1, np.zeros(2 * PERIOD, np.int64)])
        at = (np.arange(-(-self.size // PERIOD))[:, None] * PERIOD + COVER).ravel()
        self.at = at = at[at < self.size]
        pairs = [self.words[at + k] << 32 | self.words[at + k + 1] for k in range(0, PERIOD - 1, 2)] + [self.words[at + PERIOD - 1]]
        levels = [_dense(np.lexsort(pairs[::-1]), *pairs)]
        # Each level compares twice as many words as the one before.
        while len(at) and levels[-1].max() + 1 < len(at):
            ahead, rank = len(COVER) << (len(levels) - 1), levels[-1]
            following = np.zeros(len(at), np.int64)
            following[: max(0, len(at) - ahead)] = rank[ahead:] + 1
            both = rank << 32 | following
            levels.append(_dense(np.argsort(both, kind="stable"), both))
        self.place = levels[-1]
        order = np.empty(len(at), np.int64)
        order[self.place] = np.arange(len(at))
        self.least = [self._shared(levels, order[:-1], order[1:])]
        while (width := 1 << len(self.least)) <= len(self.least[0]):
            last, half = self.least[-1], width // 2
            self.least.append(np.minimum(last[: len(last) - half], last[half:]))

    def _shared(self, levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of pairs of sampled suffixes, from the longest level down."""
        a, b, found = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < len(self.at))
            same = inside[levels[k][a[inside]] == levels[k][b[inside]]]
            found[same] += PERIOD << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        inside = np.flatnonzero(np.maximum(a, b) < len(self.at))
        found[inside] += self._compare(self.at[a[inside]], self.at[b[inside]], np.full(len(inside), PERIOD - 1))
        return found

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words of two positions, compared one by one up to ``most``."""
        found, active = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(PERIOD - 1):
            active = active[most[active] > k]
            active = active[self.words[a[active] + k] == self.words[b[active] + k]]
            found[active] += 1
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from each ``a`` and ``b`` on, where ``a`` < ``b`` <= length of the sequence."""
        steps = _STEPS[a % PERIOD, (b - a) % PERIOD]
        found = self._compare(a, b, steps)
        far = np.flatnonzero((found == steps) & (b + steps < self.size))
        x, y = ((p[far] + steps[far]) for p in (a, b))
        x, y = (self.place[p // PERIOD * len(COVER) + _IN_COVER[p % PERIOD]] for p in (x, y))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            now = level == k
            table = self.least[k]
            found[far[now]] += np.minimum(table[low[now]], table[high[now] - (1 << k)])
        return found


def _grid(size: int, longest: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods at which a run has to agree with itself, in bounded pieces."""
    periods = np.arange(1, longest // 2 + 1)
    steps = np.maximum(periods, least - periods)
    counts = np.maximum(0, -(-(size - periods) // steps))
    ends = np.cumsum(counts)
    begin = 0
    while begin < len(periods):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, "right")))
        n = counts[begin:end]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield number * np.repeat(steps[begin:end], n), np.repeat(periods[begin:end], n)
        begin = end


def find_runs(words: np.ndarray, ends: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, ordered by start and period.

    ``words`` holds a number for each word of several texts; text ``i`` ends before ``ends[i]``.
    No run crosses two texts.
    """
    sizes = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), sizes)
    # One number of its own after each text keeps comparisons inside it.
    closed = np.empty(len(words) + len(ends), np.int64)
    closed[np.arange(len(words)) + text] = words
    closed[ends + np.arange(len(ends))] = int(words.max(initial=0)) + 1 + np.arange(len(ends))
    text = np.repeat(np.arange(len(ends)), sizes + 1)
    near = max(1, least // 2)
    padded = np.concatenate([np.full(near, -1), closed, np.full(near, -2)])
    found = []
    for at, period in _grid(len(closed), int(sizes.max(initial=0)), least):
        same = closed[at] == closed[at + period]
        at, period = at[same], period[same]
        # Half of the least length has to agree around the position.
        left, right = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for side, step in ((left, -1), (right, 1)):
            active = np.arange(len(at))
            for k in range(1, near):
                x = at[active] + near + step * k
                active = active[padded[x] == padded[x + period[active]]]
                side[active] += 1
        near_enough = (left + right + 1 >= near) & (text[at] == text[at + period])
        found.append((at[near_enough], period[near_enough]))
    at, period = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in found)]) for i in (0, 1))
    if not len(at):
        return at, at, at
    # Only texts with such a position are sorted.
    wanted = np.zeros(len(ends), bool)
    wanted[text[at]] = True
    chosen = wanted[text]
    moved = np.cumsum(chosen) - 1
    closed, origin, at = closed[chosen], np.flatnonzero(chosen), moved[at]
    n = len(closed)
    right = CommonExtensions(closed)(at, at + period)
    left = CommonExtensions(closed[::-1])(n - at - period, n - at)
    length = left + right + period
    whole = length >= np.maximum(least, 2 * period)
    start, length, period = (at - left)[whole], length[whole], period[whole]
    # A run repeats with every multiple of its period as well; the smallest one counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    start = origin[start[order]]
    return start - text[start], length[order], period[order]


def _words(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    """All words of a block, and where each text's words end."""
    starts, ends = block.words()
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    data = np.ascontiguousarray(block.data[block.in_words()])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words, block.per_row(starts)[1:]


def _search(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for piece, block in blocks(batches, "text"):
        words, ends = _words(block)
        numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        start, length, period = find_runs(numbers, ends, least)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change)[:-1] == 0
        kept_ends = np.concatenate([[0], np.cumsum(kept)])[ends]
        lines = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], kept_ends]), pa.int32()), words.filter(pa.array(kept)))
        begins = np.concatenate([[0], ends[:-1]])
        of_text = np.searchsorted(ends, start, "right")
        runs = pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (start - begins[of_text], length, period)], ["start", "length", "period"])
        bounds = pa.array(np.concatenate([[0], np.searchsorted(start, ends, "left")]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [piece.column("row"), pa.array(np.diff(ends, prepend=0), pa.int64()), pa.ListArray.from_arrays(bounds, runs),
             pc.binary_join(lines, b" ").cast(pa.string())],
            ["row", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """All runs of every text, and the text without their repeats.

    Words are separated by blanks and the control characters 9 to 13.  Returns one row for each row
    of ``docs``: the ``key`` column, ``n_words``, ``runs`` (start, length and period in words, the
    first word being 0, ordered by start and period) and ``collapsed``: the words joined by single
    blanks, without those that a run holds after its first period.  NULL and blank texts have no
    words and an empty ``collapsed``.  Rows with equal keys are judged one by one, and other columns
    are ignored, whatever their names.
    """
    if least_words < 2:
        raise ValueError("least_words must be 2 or more")
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    schema = f"row {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    found = rows.mapInArrow(lambda batches: _search(batches, least_words), schema)
    return found.withColumnRenamed("row", key)
