"""Runs of repeated words, compared with a search that tries every period at every word."""

import random
import re

import numpy as np
import pytest

from tidewater.llm.periodic_runs import CommonExtensions, find_runs, periodic_runs


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(rng):
    """Words that the test makes up, often with a repeated stretch at the end."""
    n, variety = rng.choice([0, 1, 11, 12, 13, 40, 150]), rng.choice([1, 2, 3, 30])
    words = [f"w{rng.randrange(variety)}" for _ in range(n)]
    if n > 20 and rng.random() < 0.6:
        start = rng.randrange(n)
        period = rng.randint(1, max(1, (n - start) // 3))
        words[start:] = [words[start + i % period] for i in range(n - start)]
    return words


@pytest.mark.parametrize("seed", range(150))
def test_runs_of_several_texts_equal_those_of_each(seed):
    rng = random.Random(seed)
    texts = [made_up_words(rng) for _ in range(rng.randint(1, 6))]
    least = rng.choice([2, 5, 12, 13])
    numbers = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    ends = np.cumsum([len(t) for t in texts])
    found = find_runs(np.array([numbers[w] for t in texts for w in t], np.int64), ends, least)
    expected = [(s + int(end) - len(t), n, p) for t, end in zip(texts, ends) for s, n, p in plain_runs(t, least)]
    assert list(zip(*(x.tolist() for x in found))) == expected


def test_common_extensions_equal_word_by_word_comparison():
    rng = np.random.default_rng(5)
    for size, variety in [(1, 1), (2, 1), (40, 1), (60, 2), (300, 3)]:
        words = rng.integers(0, variety, size)
        a, b = np.triu_indices(size, 1)
        expected = []
        for i, j in zip(a, b):
            n = 0
            while j + n < size and words[i + n] == words[j + n]:
                n += 1
            expected.append(n)
        assert CommonExtensions(words)(a, b).tolist() == expected


def test_texts_of_every_kind(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "go " * 12, "go " * 11, "a b " * 15, "\x0bx\x0c y\r\n" * 8, "lone tail " * 20 + "end",
             " ".join(f"n{i}" for i in range(30_000)), "same text " * 9, "same text " * 9, *(" ".join(made_up_words(rng)) for _ in range(60))]
    rows = [(i // 2, t, "x", 1) for i, t in enumerate(texts)]
    # Columns named like those of the result are ignored, and keys may repeat.
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, row int")
    found = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    expected = []
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else []
        expected.append((key, len(words), runs, plain_collapsed(words, runs)))
    assert found == sorted(expected)


def test_empty_table(spark):
    found = periodic_runs(spark.createDataFrame([], "doc_id bigint, text string"))
    assert found.columns == ["doc_id", "n_words", "runs", "collapsed"] and found.count() == 0
