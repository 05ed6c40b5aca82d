"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger stores the measurements and one
integer in which bit ``k`` is set when rule ``k`` failed; a policy is the set of rules
that reject a text, so trying another policy, or asking what a single rule costs, reads
the ledger and never the texts.

NULL and empty texts have no words: all their measurements are 0 and only
``few_words`` fails.  Lines are cut at line feeds and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.textblocks import HASH_BITS, HASH_MASK, TextBlock, blocks, distinct, ngram_hashes
from tidewater.session import ship_package

#: Rules in the order of their bits.
RULES = ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals")
#: Rules that reject a text, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2024-1": ("few_words", "repeated_words", "symbols", "repeated_lines"),
    "2024-2": RULES,
}
CURRENT_POLICY = "2024-2"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _seen_before(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of (row, hash), and the sorted keys that occur more than once."""
    keys = (row.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes & HASH_MASK)
    ordered = np.sort(keys)
    return keys, distinct(ordered[1:][ordered[1:] == ordered[:-1]])


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """The measurements of each text of a block."""
    data, rows = block.data, block.rows
    starts, ends = block.words()
    first = block.per_row(starts)
    owner = np.repeat(np.arange(rows), np.diff(first))
    capital = (data >= 65) & (data <= 90)
    if len(data) > 1:
        capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)

    # Words inside three-word windows that occur at least twice in their text.
    windows = ngram_hashes(block.hashes(starts, ends), 3)
    whole = owner[: len(windows)] == owner[2:] if len(windows) else np.zeros(0, bool)
    keys, twice = _seen_before(owner[: len(windows)][whole], windows[whole])
    at = np.flatnonzero(whole)[_member(keys, twice)]
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[at + k] = True

    # Lines that hold a word and equal an earlier line of the text.
    begin, end = block.spans(data != 10)
    filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[filled], end[filled]
    line_first = block.per_row(begin)
    line_owner = np.repeat(np.arange(rows), np.diff(line_first))
    keys, twice = _seen_before(line_owner, block.hashes(begin, end))
    copies = _member(keys, twice)
    kinds = np.bincount((twice >> np.uint64(HASH_BITS)).astype(np.int64), minlength=rows)
    return {
        "n_words": np.diff(first),
        "word_chars": block.count_per_row(block.in_words() & ((data & 0xC0) != 0x80)),
        "n_symbols": block.count_per_row(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_owner[copies], minlength=rows) - kinds,
        "n_repeat_words": np.bincount(owner[repeated], minlength=rows),
        "n_lines": np.diff(line_first),
        "n_capitals": block.count_per_row(capital),
    }


def failures(m: dict[str, np.ndarray]) -> np.ndarray:
    """One integer per text with the bits of the rules it fails."""
    some = m["n_words"] > 0
    failed = {
        "few_words": m["n_words"] < 50,
        "repeated_words": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": 2 * m["n_dup_lines"] > m["n_lines"],
        "word_length": some & ((m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 10 * m["n_words"])),
        "capitals": 10 * m["n_capitals"] > 4 * m["word_chars"],
    }
    return sum(failed[rule].astype(np.int64) << k for k, rule in enumerate(RULES))


def policy_mask(policy: str) -> int:
    """The bits of the rules by which a policy rejects."""
    return sum(1 << RULES.index(rule) for rule in POLICIES[policy])


def rejected(bits: Column, policy: str) -> Column:
    """Whether failure bits reject a text under a policy."""
    return bits.bitwiseAND(F.lit(policy_mask(policy))) != 0


def ledger(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with its measurements and ``failures``."""
    ship_package(docs.sparkSession)
    rows = docs.select(*keep, F.col(text).alias("_text"))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, "_text"):
            m = measure(block)
            values = [pa.array(m[k].astype(np.int64)) for k in MEASURES] + [pa.array(failures(m))]
            yield pa.RecordBatch.from_arrays([piece.column(c) for c in keep] + values, names=[*keep, *MEASURES, "failures"])

    schema = rows.select(*keep).schema
    for name in (*MEASURES, "failures"):
        schema = schema.add(name, "long")
    return rows.mapInArrow(evaluate, schema)


def keep_passing(docs: DataFrame, policy: str = CURRENT_POLICY, text: str = "text") -> DataFrame:
    """The rows that a policy accepts, all columns unchanged."""
    ship_package(docs.sparkSession)
    mask = policy_mask(policy)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, text):
            yield piece.filter(pa.array(failures(measure(block)) & mask == 0))

    return docs.mapInArrow(sift, docs.schema)


def ablations(entries: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that no other rule rejects.

    The second figure is what dropping the rule would let back in.
    """
    bits = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    patterns = entries.groupBy(bits.alias("bits")).agg(F.count("*").alias("texts"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES.index(r)).alias("bit")) for r in POLICIES[policy]])
    return (
        patterns.select("bits", "texts", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("texts")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("texts")).otherwise(0)).alias("failed_alone"),
        )
    )
