"""Cross-entropy difference: how much more a text resembles a target than the corpus.

Two bigram models are counted, one on the target texts and one on the whole corpus.  They
are matched: both use one vocabulary (words with A-Z lower-cased; a word never seen has the
share of one among VOCABULARY), the same smoothing, and the larger model's counts scaled to
the smaller's size, so that neither has an advantage from seeing more text.  A text's score
is its loss per word under the target model minus its loss under the background model; the
lower, the closer to the target.

Every word and word pair of every text is counted, in two folds by a hash of the key, and
each text is scored by the counts of the other fold: a text never vouches for itself.

The counts are as large as the corpus asks for, so they are never gathered in one place.
Texts are dealt into shards of bounded size.  A shard lists its different n-grams once, in
order and cut into ranges; a range adds up the lists of all shards and answers each with the
counts of its n-grams; the shard makes the same list again and scores its texts.

A text without words has no score (NULL).  Without target texts the target model has no
counts, only the uniform share.  Repeated rows are counted and scored as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import checkpointed
from tidewater.llm.textblocks import TextBlock, blocks, lower_ascii, mix64
from tidewater.session import ship_package

VOCABULARY = 1 << 20
#: Weight of the shorter context, in occurrences: a word seen this often counts half.
BACKOFF = 4.0
SHARD_BYTES = 1 << 24
FOLDS = 2
#: Rows with one key are spread over so many shards for each ``SHARD_BYTES`` of their texts.
SPREAD = 4
#: The n-gram that stands before the first word of a text.
START = np.uint64(0)
_ODD = np.uint64(1)


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word (even), of the word before it, of both as a pair (odd), and each row's first word."""
    starts, ends = block.words()
    first = block.per_row(starts)
    word = (block.hashes(starts, ends, lower_ascii(block.data)) | _ODD) + _ODD
    before = np.concatenate([[START], word[:-1]])[: len(word)]
    before[first[:-1][first[:-1] < first[1:]]] = START
    return word, before, mix64(before * np.uint64(3) + word) | _ODD, first


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their bytes of equal weight together, where compression finds long runs."""
    return values.reshape(-1, 1).view(np.uint8).T.tobytes()


def _unpacked(packed: pa.Scalar, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed.as_buffer(), np.uint8).reshape(width, -1).T).view(kind).reshape(-1)


def _tally(grams: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams in order, with the sum of each one's weights (a column per model)."""
    order = np.argsort(grams)
    grams = grams[order]
    begin = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
    return grams[begin], np.add.reduceat(weights[order], begin) if len(begin) else weights[:0]


def _shard_list(texts: pa.Table, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a shard in order, and how often both models see them.

    ``targets`` says which rows are examples of the target.
    """
    parts, row = [(np.zeros(0, np.uint64), np.zeros((0, 2), np.int32))], 0
    for _, block in blocks(texts.to_batches(), "text"):
        word, _, pair, first = _grams(block)
        mine, row = targets[row : row + block.rows].astype(np.int32), row + block.rows
        n = np.diff(first)
        each, opened = np.repeat(mine, n), mine[n > 0]
        seen = np.concatenate([each, each, opened])
        parts.append(_tally(np.concatenate([word, pair, np.full(len(opened), START)]), np.column_stack([seen, np.ones_like(seen)])))
    return _tally(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def _lists(texts: DataFrame, targets: DataFrame, ranges: int) -> DataFrame:
    """For each shard and range of hashes, the shard's n-grams and their counts."""

    def listed(key: tuple, rows: pa.Table, wanted: pa.Table) -> pa.Table:
        grams, counts = _shard_list(rows, np.isin(rows.column("key_hash").to_numpy(), wanted.column("key_hash").to_numpy())) if rows.num_rows else ([], [])
        place = ((np.asarray(grams, np.uint64) >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        used, begin = np.unique(place, return_index=True)
        spans = list(zip(begin.tolist(), [*begin[1:].tolist(), len(grams)], strict=False))
        values = [
            pa.array(used.astype(np.int64)),
            pa.array([key[0].as_py()] * len(spans), pa.int64()),
            pa.array([_packed(grams[a:b]) for a, b in spans], pa.binary()),
            pa.array([_packed(counts[a:b].T.astype(np.int64, "C")) for a, b in spans], pa.binary()),
        ]
        return pa.table(values, names=["range", "shard", "grams", "counts"])

    together = texts.groupBy("shard").cogroup(targets.groupBy("shard"))
    return together.applyInArrow(listed, "range long, shard long, grams binary, counts binary")


def _answers(lists: DataFrame) -> DataFrame:
    """For each list, the counts that its n-grams have in the other fold, in the list's order."""

    def answered(key: tuple, rows: pa.Table) -> pa.Table:
        grams = [_unpacked(x, np.uint64) for x in rows.column("grams")]
        counts = [_unpacked(x, np.int64).reshape(2, -1).T for x in rows.column("counts")]
        folds = rows.column("shard").to_numpy() % FOLDS
        found: list[bytes] = [b""] * len(grams)
        for fold in range(FOLDS):
            others = np.flatnonzero(folds != fold)
            known = np.concatenate([np.zeros(0, np.uint64), *(grams[i] for i in others)])
            known, seen = _tally(known, np.concatenate([np.zeros((0, 2), np.int64), *(counts[i] for i in others)]))
            known, seen = np.append(known, ~START), np.append(seen, [[0, 0]], axis=0)
            for i in np.flatnonzero(folds == fold):
                at = np.searchsorted(known, grams[i])
                found[i] = _packed(np.where(known[at] == grams[i], seen[at].T, 0))
        return pa.table([rows.column("shard"), rows.column("range"), pa.array(found, pa.binary())], names=["shard", "range", "counts"])

    return lists.groupBy("range").applyInArrow(answered, "shard long, range long, counts binary")


def _sizes(rows: DataFrame, wanted: DataFrame) -> tuple[int, list[list[int]]]:
    """Bytes of all texts, and for each fold the words outside it: of the target, of all."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, "text"):
            values = [piece.column("key_hash"), piece.column("fold"), np.diff(block.per_row(block.words()[0])), np.diff(block.offsets)]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["key_hash", "fold", "words", "bytes"])

    lengths = rows.select("key_hash", "fold", "text").mapInArrow(measured, "key_hash long, fold long, words long, bytes long")
    both = lengths.join(wanted.withColumn("in_target", F.lit(1)), "key_hash", "left").groupBy("fold")
    found = both.agg(F.sum(F.when(F.col("in_target") == 1, F.col("words"))).alias("target"), F.sum("words").alias("all"), F.sum("bytes").alias("bytes")).collect()
    outside = [[sum(r[c] or 0 for r in found if r["fold"] != fold) for c in ("target", "all")] for fold in range(FOLDS)]
    return sum(r["bytes"] for r in found), outside


def _losses(seen: np.ndarray, alone: np.ndarray, context: np.ndarray, total: float) -> np.ndarray:
    """Negative log probability of words, from the counts of the pair, the word and the word before."""
    share = (alone + 1) / (total + VOCABULARY)
    return -np.log((seen + BACKOFF * share) / (context + BACKOFF))


def score(docs: DataFrame, targets: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, both losses per word and their difference for every row.

    ``targets`` holds the keys of the rows that are examples of the target; other columns,
    repeated keys, NULL and keys without a row mean nothing.
    """
    ship_package(docs.sparkSession)
    fold = F.pmod(F.xxhash64(key, F.lit("fold")), F.lit(FOLDS))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key).alias("key_hash"), fold.alias("fold"))
    wanted = targets.where(F.col(key).isNotNull()).select(F.xxhash64(F.col(key).cast(docs.schema[key].dataType)).alias("key_hash"), fold.alias("fold")).distinct()
    total, outside = _sizes(rows, wanted.select("key_hash"))
    shards = total // (SHARD_BYTES * FOLDS) + 1

    # Only keys with much text need several shards, and there are few of those.
    large = rows.groupBy("key_hash").agg(F.floor(F.sum(F.octet_length("text")) * SPREAD / SHARD_BYTES).alias("more")).where("more > 0")
    large = F.broadcast(checkpointed(large.select("key_hash", F.least(F.col("more") + 1, F.lit(shards)).alias("parts"))))
    parts = F.coalesce("parts", F.lit(1).cast("long"))

    def shard(part: Column) -> Column:
        return (F.pmod(F.pmod("key_hash", F.lit(shards)) + part, F.lit(shards)) * FOLDS + F.col("fold")).alias("shard")

    # The row number spreads equal rows, too.  Both uses of the texts read one exchange.
    texts = rows.withColumn("row", F.monotonically_increasing_id()).join(large, "key_hash", "left")
    texts = texts.select(shard(F.pmod(F.xxhash64("row"), parts)), "key_hash", "key", "text")
    wanted = wanted.join(large, "key_hash", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    wanted = wanted.select(shard(F.col("part")), "key_hash").distinct()
    answers = _answers(_lists(texts, wanted, shards * FOLDS))
    measures = ["target_loss", "background_loss", "loss_difference"]

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        known, _ = _shard_list(left, np.zeros(left.num_rows, bool))
        parts = [_unpacked(x, np.int64).reshape(2, -1) for x in right.sort_by("range").column("counts")]
        counts = np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1)
        if counts.shape[1] != len(known):
            raise RuntimeError("the texts were dealt differently when read again")
        sizes = outside[key[0].as_py() % FOLDS]
        done = []
        for piece, block in blocks(left.to_batches(), "text"):
            word, before, pair, first = _grams(block)
            n = np.diff(first)
            at = [np.searchsorted(known, x) for x in (pair, word, before)]
            mean = []
            for size, seen in zip(sizes, counts, strict=True):
                scale = min(sizes) / max(size, 1)
                loss = _losses(*(seen[x] * np.float64(scale) for x in at), size * scale)
                sums = np.concatenate([[0.0], np.cumsum(loss)])
                mean.append((sums[first[1:]] - sums[first[:-1]]) / np.maximum(n, 1))
            values = [pa.array(x, mask=n == 0) for x in (*mean, mean[0] - mean[1])]
            done.append(pa.table([piece.column("key"), pa.array(n.astype(np.int64)), *values], names=["key", "n_words", *measures]))
        return pa.concat_tables(done)

    schema = rows.select("key").schema.add("n_words", "long")
    for name in measures:
        schema = schema.add(name, "double")
    scored = texts.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(compare, schema)
    return scored.withColumnRenamed("key", key)
