"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts, up to three bytes long, with the counts of
the bytes that followed them.  A byte that a context has not seen costs an escape and
is looked for in the next shorter context, down to a uniform choice, so any text has
an exact code length under every language.  The language with the shortest code wins.

Training freezes the statistics: the code length of every byte after every known
context is written to one table, and scoring a text is a sum of table entries.  Case
is folded for A-Z and the Latin-1 capitals.

Texts that are NULL or hold no letter get ``und`` with score 0.  Ties go to the
language that comes first in alphabetical order.  A table without labelled rows
trains a model of no language, which answers ``und`` throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.textblocks import TextBlock, blocks, lower_ascii
from tidewater.session import ship_package

ORDER = 3
UNKNOWN = "und"
_LETTER = "_has_letter"


@dataclass
class LanguageModel:
    """Frozen statistics: ``bits[context, byte class]`` holds one code length per language."""

    languages: list[str]
    byte_class: np.ndarray
    context_of: np.ndarray
    bits: np.ndarray


def fold_case(block: TextBlock) -> np.ndarray:
    """The block's bytes with A-Z and the capitals of the Latin-1 range lower-cased."""
    data = lower_ascii(block.data)
    if len(data) > 1:
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        data[1:][capital] += 0x20
    return data


def _with_history(block: TextBlock, data: np.ndarray) -> list[np.ndarray]:
    """The bytes one, two and three places back; before a text stand blanks."""
    history = []
    firsts = block.offsets[:-1][block.offsets[1:] > block.offsets[:-1]]
    for back in range(1, ORDER + 1):
        past = np.full(len(data), 0x20, np.uint8)
        past[back:] = data[:-back]
        for k in range(back):
            at = firsts + k
            past[at[at < len(data)]] = 0x20
        history.append(past)
    return history


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, block in blocks(batches, "text"):
        data = fold_case(block)
        one, two, three = (x.astype(np.uint32) for x in _with_history(block, data))
        code = (three << 24) | (two << 16) | (one << 8) | data
        languages = np.asarray(piece.column("lang").to_pylist(), object)
        owner = np.repeat(np.arange(block.rows), np.diff(block.offsets))
        for lang in sorted(set(languages)):
            found, times = np.unique(code[(languages == lang)[owner]], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(times)],
                names=["lang", "code", "times"],
            )


def _ppm_tables(codes: np.ndarray, times: np.ndarray, languages: int, owner: np.ndarray, least: int) -> tuple:
    """Byte classes, the context of every three preceding classes, and all code lengths."""
    past = np.stack([(codes >> s) & 255 for s in (24, 16, 8, 0)])
    byte_class = np.zeros(256, np.uint8)
    used = np.unique(past)
    byte_class[used] = np.arange(1, len(used) + 1) if len(used) < 255 else np.arange(len(used))
    width = int(byte_class.max()) + 1
    a, b, c, s = (byte_class[x].astype(np.int64) for x in past)
    bits = np.full((1, width, languages), np.log2(width), np.float32)
    context_of = np.zeros(width**ORDER, np.int32)
    everywhere = np.arange(width**ORDER)
    shorter = np.zeros(1, np.int64)
    for order, context in enumerate((np.zeros_like(c), c, b * width + c, (a * width + b) * width + c)):
        known, at = np.unique(context, return_inverse=True)
        weight = np.bincount(at, times)
        frequent = weight >= (least if order else 0)
        known, place = known[frequent], np.cumsum(frequent) - 1
        row = frequent[at]
        counts = np.zeros((len(known), width, languages))
        np.add.at(counts, (place[at[row]], s[row], owner[row]), times[row])
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        # A context keeps the code lengths of the next shorter one where it has to escape.
        parent = bits[context_of[known]] if order else bits[shorter]
        with np.errstate(divide="ignore", invalid="ignore"):
            seen = -np.log2(counts / (total + kinds))
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
        fresh = np.where(counts > 0, seen, parent + escape).astype(np.float32)
        slot = np.full(width**order, -1, np.int64)
        slot[known] = len(bits) + np.arange(len(known))
        here = slot[everywhere % width**order]
        context_of = np.where(here >= 0, here, context_of).astype(np.int32)
        bits = np.concatenate([bits, fresh])
    return byte_class, context_of, bits


def train(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", texts_per_language: int = 1000, least: int = 8
) -> LanguageModel:
    """Fit the context trees on labelled texts.

    ``texts_per_language`` bounds the sample: of a language with more labelled rows,
    about that many are taken by a hash of ``key``.  Whole texts are counted, on the
    executors.  ``least`` is the number of times a context must occur to be kept.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((1, 1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, texts_per_language / sizes[l]))])
    draw = F.pmod(F.xxhash64("key", F.lit("language sample")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    counts = (
        rows.where(F.col("text").isNotNull() & (draw < share[F.col("lang")]))
        .select("lang", "text")
        .mapInArrow(_count_contexts, "lang string, code long, times long")
        .groupBy("lang", "code")
        .agg(F.sum("times").alias("times"))
        .toPandas()
    )
    owner = np.searchsorted(languages, counts["lang"].to_numpy(str)) if len(counts) else np.zeros(0, np.int64)
    tables = _ppm_tables(counts["code"].to_numpy(np.int64), counts["times"].to_numpy(np.int64), len(languages), owner, least)
    return LanguageModel(languages, *tables)


def code_lengths(model: LanguageModel, block: TextBlock) -> np.ndarray:
    """Bits that each language needs for each text of a block."""
    data = fold_case(block)
    total = np.zeros((block.rows, len(model.languages)))
    if len(data):
        one, two, three = (model.byte_class[x].astype(np.int64) for x in _with_history(block, data))
        width = model.bits.shape[1]
        context = model.context_of[(three * width + two) * width + one].astype(np.int64)
        cost = model.bits.reshape(-1, len(model.languages))[context * width + model.byte_class[data]]
        full = np.flatnonzero(np.diff(block.offsets))
        total[full] = np.add.reduceat(cost, block.offsets[:-1][full], axis=0, dtype=np.float64)
    return total


def decide(model: LanguageModel, block: TextBlock, has_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's language (-1: none) and the language's posterior probability."""
    if not model.languages:
        return np.full(block.rows, -1), np.zeros(block.rows)
    bits = code_lengths(model, block)
    best = bits.argmin(1)
    score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
    return np.where(has_letter, best, -1), np.where(has_letter, score, 0.0)


def _letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and ``score`` (0 to 1)."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.col(text).alias("_text"), _letter(text).alias(_LETTER))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.asarray([*shared.value.languages, UNKNOWN], object)
        for piece, block in blocks(batches, "_text"):
            best, score = decide(shared.value, block, piece.column(_LETTER).to_numpy(zero_copy_only=False))
            kept = [piece.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names[best], pa.string()), pa.array(score)], names=[*keep, "lang_pred", "score"])

    schema = rows.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(label, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """The rows whose language is known with at least ``least_score``, all columns unchanged,
    whatever their names."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = docs.columns
    places = [f"c{i}" for i in range(len(columns))]
    text = places[columns.index(text)]

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, text):
            best, score = decide(shared.value, block, piece.column(_LETTER).to_numpy(zero_copy_only=False))
            yield piece.filter(pa.array((best >= 0) & (score >= least_score))).select(places).rename_columns(columns)

    return docs.toDF(*places).withColumn(_LETTER, _letter(text)).mapInArrow(sift, docs.schema)
