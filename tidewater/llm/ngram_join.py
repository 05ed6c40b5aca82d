"""Near-duplicate texts by a parity-sketch join over word n-grams.

A text is the set of its five-word shingles.  The shingles are dealt by hash into the
words of a sketch, and each word holds the XOR of its shingles' hashes.  Texts that are
similar enough differ in few shingles, which leaves many of these words as they are, so
the texts agree in some of them.  Sketches are made per size band and joined word by word.

* **Width.**  A sketch has a word for every one or two shingles, and its first words are
  enough: as many as it takes to miss a link at the very threshold with a chance below
  1e-9 (:func:`sketch_size`), whatever the length of the texts.  Texts of fewer than 64
  shingles use a quarter of their shingles instead, the first ones in hash order: two
  linked texts always share one of them.
* **Copies.**  Texts with the same shingle set are one node from the start.
* **Links, not pairs.**  Texts that agree in a word are first compared with the best
  connected of them, so a family of near copies costs a comparison per member.  Texts that
  this leaves in different components meet all they agree with once more, as parity bits:
  the bits in which two sets differ are a lower bound of the shingles in which they do.
  Each text is compared with the nearest one first, which joins most components; then all
  pairs that the bound lets through and that are still apart are compared by shingles.
  A family whose members mostly fall short of the threshold still costs a few machine
  words per pair, in tiles of bounded size, but no row.

A text of fewer than five words is one shingle, its whole word sequence.  Texts without
words and NULL texts have no shingle and link with nothing.  Rows that share a key are
judged by their own texts; a component is named by its smallest key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.columns import free_name, quoted
from tidewater.llm.components import checkpointed, connected_components
from tidewater.llm.parity_bits import PERCENT, parity_bits, possible_links
from tidewater.llm.textblocks import HASH_BITS, HASH_MASK, TextBlock, blocks, distinct, lower_ascii, mix64, ngram_hashes
from tidewater.session import ship_package

SHINGLE_WORDS = 5
_MISS = 20.8  # natural logarithm of one over the accepted chance of missing a link
_SMALL_BAND = 6  # bands below hold texts of fewer than 2 ** 6 shingles
_PER_WORD = 1.5  # shingles to a word of a sketch, for the smallest texts of its band
_FILTER_BITS = 27
_FEW_PAIRS = 500_000  # so many can be broadcast


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a block: their hashes, ordered by row; row bounds; set ids."""
    starts, ends = block.words()
    words = block.hashes(starts, ends, lower_ascii(block.data))
    first = block.per_row(starts)
    count = np.diff(first)
    owner = np.repeat(np.arange(block.rows), count)
    grams = ngram_hashes(words, SHINGLE_WORDS)
    whole = owner[: len(grams)] == owner[SHINGLE_WORDS - 1 :] if len(grams) else np.zeros(0, bool)
    row, value = owner[: len(grams)][whole], grams[whole]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(count == size)
        if len(short):
            text = ngram_hashes(words, size)[first[short]]
            row, value = np.concatenate([row, short]), np.concatenate([value, mix64(text + np.uint64(size))])
    keys = distinct((row.astype(np.uint64) << np.uint64(HASH_BITS)) | (value & HASH_MASK))
    bounds = np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(block.rows + 1, dtype=np.uint64))
    shingles = keys & HASH_MASK
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(mix64(shingles + np.uint64(1)), out=sums[1:])
    sets = mix64(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return shingles, bounds, sets.view(np.int64)


@lru_cache
def sketch_size(band: int) -> tuple[int, int]:
    """Words in the sketch of texts with 2 ** band to 2 ** (band + 1) - 1 shingles, and how
    many of them are used.

    At the threshold, a quarter of all ``s`` shingles of two texts belongs to one of them
    only.  With ``w`` words, one is filled alike with chance
    ``exp(-s / 4w) * (1 - exp(-3s / 4w))``, which is least at an end of the range of ``s``.
    """
    words = int(2**band / _PER_WORD)
    largest = 2 * (2 ** (band + 1) - 1) * 100 / (100 + PERCENT)
    differ = (100 - PERCENT) / 100
    alike = min(math.exp(-differ * s / words) * (1 - math.exp((differ - 1) * s / words)) for s in (2**band, largest))
    return words, min(words, math.ceil(_MISS / -math.log(1 - alike)))


def _first_shingles(shingles: np.ndarray, bounds: np.ndarray, small: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of small sets: those that a set cannot have all to itself if it is linked."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = small[owner]
    hashed, owner = mix64(shingles[inside] + np.uint64(1)), owner[inside]
    order = np.lexsort((hashed, owner))
    hashed, owner = hashed[order], owner[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    first = place <= sizes[owner] * (100 - PERCENT) // 100
    return hashed[first], owner[first]


def sketch_keys(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of a block's sets, with the row of each key."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own_band = np.frexp(np.maximum(sizes, 1))[1] - 1
    found = [_first_shingles(shingles, bounds, own_band < _SMALL_BAND)]
    for band in range(_SMALL_BAND, int(own_band.max(initial=0)) + 2):
        # A set near the top of its band can link with one of the next band.
        here = (own_band == band) | ((own_band == band - 1) & (sizes * 100 >= PERCENT * 2**band))
        if not here.any():
            continue
        words, used = sketch_size(band)
        inside = here[owner]
        hashed = mix64(shingles[inside] + (np.uint64(band) << np.uint64(HASH_BITS)))
        word = (hashed >> np.uint64(20)) % np.uint64(words)
        kept = word < used
        slot = owner[inside][kept] * used + word[kept].astype(np.int64)
        order = np.argsort(slot, kind="stable")
        slot, hashed = slot[order], hashed[kept][order]
        if not len(slot):
            continue
        begin = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        parity = np.bitwise_xor.reduceat(hashed, begin)
        slot = slot[begin]
        found.append((mix64(parity + (slot % used).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), slot // used))
    keys, rows = zip(*found, strict=True)
    return np.concatenate(keys), np.concatenate(rows)


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A bit map of fixed size with a bit set for each node; it can only say yes too often."""
    place = F.shiftrightunsigned("node", 64 - _FILTER_BITS)
    piece = _FILTER_BITS - 7

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << piece, bool)
        bits[table["place"].to_numpy() & ((1 << piece) - 1)] = True
        return pa.table({"piece": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(bits).tobytes()])})

    places = nodes.select(place.alias("place")).distinct().withColumn("piece", F.shiftright("place", piece))
    found = places.groupBy("piece").applyInArrow(pack, "piece long, bits binary").collect()
    bits = np.zeros((1 << 7, 1 << (piece - 3)), np.uint8)
    for row in found:
        bits[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    pairs = checkpointed(pairs)
    if pairs.count() <= _FEW_PAIRS:
        # Only the sets that are compared are shuffled.
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = sets.join(F.broadcast(nodes), "node", "left_semi")
    sets = sets.dropDuplicates(["node"])
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)])
                shared = len(both) - len(distinct(both))
                linked.append(100 * shared >= PERCENT * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(b, "b").join(a, "a").select("a", "b", "of_a", "of_b").mapInArrow(similar, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for _, block in blocks(batches, "text"):
            shingles, bounds, sets = shingle_sets(block)
            new = np.zeros(block.rows, bool)
            for i, node in enumerate(sets.tolist()):
                if node not in sent:
                    sent.add(node)
                    new[i] = True
            keys, owner = sketch_keys(shingles, bounds)
            fresh = new[owner]
            yield pa.RecordBatch.from_arrays([pa.array(keys[fresh].view(np.int64)), pa.array(sets[owner[fresh]])], names=["word", "node"])

    of_word = Window.partitionBy("word")
    agreeing = (
        rows.select("text")
        .mapInArrow(sketch, "word long, node long")
        .withColumns({"low": F.min("node").over(of_word), "high": F.max("node").over(of_word)})
        .where("low < high")
        .select("word", "node")
    )
    # The set that agrees with others in most words stands for its neighbourhood.
    agreeing = checkpointed(agreeing.distinct())
    rank = agreeing.groupBy("node").agg((-F.count("*")).alias("rank"))
    hub = F.min(F.struct("rank", "node")).over(of_word)
    agreeing = checkpointed(agreeing.join(rank, "node").select("word", "node", hub.alias("hub")))
    wanted = spark.sparkContext.broadcast(_node_filter(agreeing.select("node")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, "text"):
            shingles, bounds, sets = shingle_sets(block)
            place = sets.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)
            hit = (wanted.value[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1
            _, first = np.unique(sets, return_index=True)
            send = np.zeros(block.rows, bool)
            send[first] = hit[first].astype(bool)
            held = [np.unique(shingles[s:e].astype(np.uint32)).tobytes() if w else None for s, e, w in zip(bounds[:-1], bounds[1:], send, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("key"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sets), pa.array(held, pa.binary())],
                names=["key", "n_shingles", "node", "shingles"],
            )

    schema = rows.select("key").schema.add("n_shingles", "long").add("node", "long").add("shingles", "binary")
    described = checkpointed(rows.mapInArrow(describe, schema))
    sets = described.where(F.col("shingles").isNotNull()).select("node", "shingles")

    nearest = agreeing.where("hub.node != node").groupBy("node").agg(F.min("hub")["node"].alias("a"))
    links = checkpointed(_compare(nearest.select("a", F.col("node").alias("b")), sets))
    agreeing = agreeing.select("word", "node")
    for nearest in (True, False):
        more = _compare(_unsettled(agreeing, connected_components(links), sets, nearest), sets)
        links = links.unionByName(checkpointed(more))
    parts = connected_components(links)

    placed = described.select("key", "n_shingles", "node").join(parts, "node", "left")
    names = placed.where(F.col("component").isNotNull() | (F.col("n_shingles") > 0))
    names = names.groupBy(F.coalesce("component", "node").alias("group")).agg(F.min("key").alias("component_id"))
    grouped = placed.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    named = grouped.join(names, "group", "left")
    return named.select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def keep_first_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each component, all columns unchanged: the row with the smallest key.

    Rows that repeat the key of a component's first row are one document delivered again;
    one of them stays.  Rows with a NULL key stay unless their text is a near duplicate of
    a row with a key.  Columns may have any names.
    """
    row = free_name(docs, "row_hash")
    rows = docs.withColumn(row, F.xxhash64(*[F.col(quoted(c)) for c in docs.columns]))
    at = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col(row).alias("row"))
    found = near_duplicates(rows.select(F.col(text).alias("text"), at.alias("at")), "text", "at").where("at = component_id")
    first = found.select(F.col("at.row").alias(row)).distinct()
    return rows.join(first, row).dropDuplicates([row]).drop(row)


def _unsettled(agreeing: DataFrame, parts: DataFrame, sets: DataFrame, nearest: bool) -> DataFrame:
    """Pairs that agree in a word, lie in different components and may yet be linked: all
    of them, or the ``nearest`` ones, whose links settle most of the others."""
    member = agreeing.join(parts, "node", "left").select("word", "node", F.coalesce("component", "node").alias("part"))
    mixed = member.groupBy("word").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size"))
    member = checkpointed(member.join(mixed.where("low < high").select("word", "size"), "word"))
    bits = parity_bits(sets.join(member.select("node").distinct(), "node", "left_semi")).dropDuplicates(["node"])
    return possible_links(member.join(bits, "node"), nearest).distinct()
