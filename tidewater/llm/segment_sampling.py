"""Distinct sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

Subword regularisation without replacement: the lattice of a text holds every way to cut
it into pieces, with a probability each.  Every segmentation gets a Gumbel perturbation of
its log probability, and the ``samples`` largest are returned, which is a draw without
replacement.  They are found by a best-first (A*) search: the largest perturbed value of
all segmentations that leave a known one at a given piece is drawn at once, from the exact
probability of that set, and the set with the largest value is opened next.

Pieces never reach across a blank or a line feed, so the lattice of a text is a chain of
short lattices, one per word, which are built once for all occurrences in a block.  The
random numbers depend on the row's key, the sample and the place in the text, so a row
gives the same segmentations wherever and whenever it is processed.

Piece probabilities follow the order of the vocabulary (Zipf's law), as merge-based
vocabularies store ranks, not probabilities.  Any byte can stand for itself at a low
probability, so every text has a segmentation and decoding restores it exactly.

Each sample comes with its log probability and its inclusion score, the probability of
being drawn given the first value that was not; dividing by it makes sums over samples
unbiased.  A text with fewer segmentations returns them all with a score of 1.  The empty
text has one, without pieces.  NULL texts have none and give no row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tidewater.llm.textblocks import TextBlock, blocks, mix64
from tidewater.session import ship_package

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (a blank for the word mark) and their log probabilities, by id."""

    pieces: tuple[bytes, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]


def read_vocabulary(model_file: str, byte_penalty: float = 6.0) -> Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, ranks, byte_ids = [], [], [0] * 256
    for i in range(model.vocab_size()):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[1:-1], 16)
            byte_ids[value] = i
            pieces.append(bytes([value]))
        else:
            plain = not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            pieces.append(model.id_to_piece(i).replace("▁", " ").encode() if plain else b"")
    for i in range(len(pieces)):
        ranks.append(-model.get_score(i) if pieces[i] and not model.is_byte(i) else 0.0)
    order = np.argsort(np.argsort(ranks, kind="stable"))
    scores = -np.log(order + 10.0)
    scores[byte_ids] = scores.min() - byte_penalty
    return Vocabulary(tuple(pieces), tuple((scores - np.log(np.exp(scores).sum())).tolist()), tuple(byte_ids))


@lru_cache(maxsize=1)
def _automaton(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Next state by state and byte, and the piece that ends in each state (-1: none)."""
    steps: dict[tuple[int, int], int] = {}
    ends = {0: -1}
    own_bytes = set(vocabulary.byte_ids)
    for i, piece in enumerate(vocabulary.pieces):
        if piece and i not in own_bytes:
            state = 0
            for byte in piece:
                state = steps.setdefault((state, byte), len(steps) + 1)
                ends.setdefault(state, -1)
            ends[state] = i
    following = np.zeros((len(ends), 256), np.int32)
    keys = np.asarray(list(steps), np.int64).reshape(-1, 2)
    following[keys[:, 0], keys[:, 1]] = list(steps.values())
    return following.reshape(-1), np.asarray([ends[s] for s in range(len(ends))])


class Lattices:
    """The lattices of some words.  A node is a byte position; edges are sorted by node."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        following, ends = _automaton(vocabulary)
        score = np.asarray(vocabulary.scores)
        stop = np.repeat(offsets[1:], np.diff(offsets))
        node = np.arange(len(data))
        found = [(node, np.ones_like(node), np.asarray(vocabulary.byte_ids)[data])]
        state, length = np.zeros(len(data), np.int32), 0
        while len(node):
            state = following.take((state << 8) + data.take(node + length))
            length += 1
            alive = state > 0
            node, state = node[alive], state[alive]
            whole = ends[state] >= 0
            found.append((node[whole], np.full(whole.sum(), length), ends[state[whole]]))
            more = node + length < stop[node]
            node, state = node[more], state[more]
        node, self.length, self.piece = (np.concatenate(x) for x in zip(*found, strict=True))

        # Probability of all ways from a node to the end of its word, last nodes first.
        left = (stop - np.arange(len(data)))[node]
        order = np.argsort(left * len(data) + node)
        node, self.length, self.piece, left = (x[order] for x in (node, self.length, self.piece, left))
        begin = np.searchsorted(left, np.arange(1, left.max(initial=0) + 2))
        after = np.zeros(len(data) + 1)
        weight = score[self.piece]
        at_end = node + self.length == stop[node]
        for a, b in zip(begin[:-1], begin[1:], strict=True):
            if a < b:
                weight[a:b] += np.where(at_end[a:b], 0.0, after[node[a:b] + self.length[a:b]])
                first = np.flatnonzero(np.concatenate([[True], node[a + 1 : b] != node[a : b - 1]]))
                top = np.maximum.reduceat(weight[a:b], first)
                sizes = np.diff(np.append(first, b - a))
                after[node[a:b][first]] = top + np.log(np.add.reduceat(np.exp(weight[a:b] - np.repeat(top, sizes)), first))
        share = np.exp(weight - after[node])
        order = np.argsort(node - 0.5 * share)  # by node, likely edges first
        self.node, self.length, self.piece, self.share = (x[order] for x in (node, self.length, self.piece, share))
        self.log_share = np.log(self.share)
        self.first = np.searchsorted(self.node, np.arange(len(data) + 1))
        sums = np.cumsum(self.share)
        self.upto = sums - np.concatenate([[0.0], sums])[self.first[self.node]]
        self.stop = stop

    def draw(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge of each node, by its probability."""
        edge = self.first[node]
        last = self.first[node + 1] - 1
        open_ = np.flatnonzero((chance > self.upto[edge]) & (edge < last))
        while len(open_):
            edge[open_] += 1
            open_ = open_[(chance[open_] > self.upto[edge[open_]]) & (edge[open_] < last[open_])]
        return edge


def _chances(seed: np.ndarray, purpose: int, place: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1) fixed by a row's seed, a purpose and a place."""
    bits = mix64(seed + np.uint64(purpose * 0xD1342543DE82EF95 % (1 << 64)) + place.astype(np.uint64) * _STEP)
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) / float(1 << 52)


def _paths(lattice: Lattices, start: np.ndarray, seed: np.ndarray, place: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """One segmentation of every word: edges in order, with the word each belongs to."""
    word, node, steps = np.arange(len(start)), start, []
    while len(word):
        edge = lattice.draw(node, _chances(seed[word], 2 * sample, (place[word] << 20) + len(steps)))
        steps.append((word, edge))
        node = node + lattice.length[edge]
        more = node < lattice.stop[start[word]]
        word, node = word[more], node[more]
    if not steps:
        return start, start
    word, edge = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.argsort(word, kind="stable")
    return edge[order], word[order]


def _bounded_gumbels(log_mass: np.ndarray, bound: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The largest perturbed value of sets of known probability, given an upper bound."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(log_mass > -600, -np.logaddexp(-bound, np.log(-np.log(chance)) - log_mass), -np.inf)


def sample_block(vocabulary: Vocabulary, block: TextBlock, seeds: np.ndarray, samples: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """Row, sample number, piece ids, log probability and inclusion score."""
    data = block.data
    blank, feed = data == 0x20, data == 0x0A
    head = feed.copy()
    head[1:] |= (blank[1:] & ~blank[:-1]) | feed[:-1]
    head[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    starts = np.flatnonzero(head)
    ends = np.append(starts[1:], len(data))
    first = block.per_row(starts)
    row = np.repeat(np.arange(block.rows), np.diff(first))
    _, example, kind = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
    size = (ends - starts)[example]
    offsets = np.concatenate([[0], np.cumsum(size)])
    lattice = Lattices(vocabulary, data[np.repeat(starts[example] - offsets[:-1], size) + np.arange(offsets[-1])], offsets)
    start, place = offsets[kind], np.arange(len(starts)) - first[row]

    fresh = [_paths(lattice, start, seeds[row], place, s) for s in range(samples)]
    bounds = [np.searchsorted(word, first) for _, word in fresh]
    for r in range(block.rows):
        yield from _search(lattice, [(e[b[r] : b[r + 1]], w[b[r] : b[r + 1]]) for (e, w), b in zip(fresh, bounds, strict=True)], r, seeds[r], samples)


def _search(lattice: Lattices, fresh: list, row: int, seed: np.uint64, samples: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """The segmentations of one row with the largest perturbed probabilities."""
    edges, words = fresh[0]
    value = -np.log(-np.log(_chances(np.array([seed]), 1, np.zeros(1, np.int64))[0]))
    found, open_sets = [], []
    cut, taken = 0, []
    while True:
        logs = lattice.log_share[edges]
        before = np.concatenate([[0.0], np.cumsum(logs)])
        found.append((lattice.piece[edges], before[-1]))
        # Sets of segmentations that leave this one at a piece from ``cut`` on.
        used = lattice.share[edges[cut:]].copy()
        if len(used) and taken:
            used[0] += lattice.share[taken].sum()
        with np.errstate(divide="ignore"):
            mass = before[cut:-1] + np.where(used < 1 - 1e-12, np.log1p(-np.minimum(used, 1)), -np.inf)
        chance = _chances(np.full(len(mass), seed), 2 * len(found) + 1, np.arange(len(mass)))
        open_sets.append([edges, words, cut, taken, _bounded_gumbels(mass, np.float64(value), chance)])
        best = max(open_sets, key=lambda s: s[4].max(initial=-np.inf))
        value = best[4].max(initial=-np.inf)
        if len(found) == samples or value == -np.inf:
            break
        edges, words, cut, taken, values = best
        at = int(values.argmax())
        values[at] = -np.inf
        taken = [*(taken if at == 0 else []), int(edges[cut + at])]
        cut += at
        # Another edge at the cut, the rest of its word, and the other words drawn anew.
        node = int(lattice.node[edges[cut]])
        choice = np.setdiff1d(np.arange(lattice.first[node], lattice.first[node + 1]), taken)
        weight = np.cumsum(lattice.share[choice])
        draws = iter(_chances(np.full(64, seed), 2 * len(found), np.arange(64) + (1 << 50)))
        tail = [int(choice[min(np.searchsorted(weight, next(draws) * weight[-1]), len(choice) - 1)])]
        word, stop = words[cut], lattice.stop[node]
        node += int(lattice.length[tail[-1]])
        while node < stop:
            chance = next(draws, None)
            if chance is None:
                draws = iter(_chances(np.full(64, seed), 2 * len(found), np.arange(64) + (1 << 50) + 64 * len(tail)))
                chance = next(draws)
            tail.append(int(lattice.draw(np.array([node]), np.array([chance]))[0]))
            node += int(lattice.length[tail[-1]])
        new_edges, new_words = fresh[len(found)]
        rest = np.searchsorted(new_words, word, "right")
        edges = np.concatenate([edges[:cut], tail, new_edges[rest:]]).astype(np.int64)
        words = np.concatenate([words[:cut], np.full(len(tail), word), new_words[rest:]])
    for number, (pieces, log_probability) in enumerate(found):
        yield row, number, pieces, log_probability, float(-np.expm1(-np.exp(min(log_probability - value, 50.0))))


def sample_segmentations(docs: DataFrame, vocabulary: Vocabulary, samples: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``sample`` (from 0, most favoured first), ``pieces``, ``log_probability`` and ``inclusion``."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(key).alias("seed"), F.concat(F.lit(" "), text).alias("text"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, "text", _BLOCK):
            seeds = mix64(piece.column("seed").to_numpy().view(np.uint64))
            row, number, ids, log_probability, inclusion = zip(*sample_block(shared.value, block, seeds, samples), strict=True)
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
            values = [piece.column("key").take(pa.array(row)), pa.array(number, pa.int32()), pieces, pa.array(log_probability), pa.array(inclusion)]
            yield pa.RecordBatch.from_arrays(values, names=["key", "sample", "pieces", "log_probability", "inclusion"])

    schema = rows.select("key").schema.add("sample", "integer").add("pieces", ArrayType(IntegerType())).add("log_probability", "double").add("inclusion", "double")
    return rows.mapInArrow(draw, schema).withColumnRenamed("key", key)


def decode(vocabulary: Vocabulary, pieces: list[int]) -> str:
    """The text that a segmentation came from."""
    return b"".join(vocabulary.pieces[i] for i in pieces)[1:].decode()


def decode_segmentations(encoded: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces") -> DataFrame:
    """``encoded`` with the ``text`` of each row's pieces (NULL for NULL)."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else decode(shared.value, x) for x in batch.column(pieces).to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(restore, StructType([*encoded.schema.fields, StructField("text", StringType())]))
