"""Near copies that mostly fall short of the threshold, compared with all pairs."""

from __future__ import annotations

import random

import pytest

from tidewater.llm import ngram_join, parity_bits


def family(members: int, words: int, changes: int, seed: int = 3) -> list[str]:
    """Made-up texts that each replace some words of one text."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    texts = []
    for i in range(members):
        own = list(base)
        for at in rng.sample(range(words), rng.randrange(1, changes)):
            own[at] = f"x{i}.{at}"
        texts.append(" ".join(own))
    return texts


def components(texts: list[str]) -> dict[int, int]:
    """Smallest linked text of each text, by comparing all pairs."""
    words = [t.split() for t in texts]
    sets = [{hash(tuple(w[j : j + 5])) for j in range(len(w) - 4)} for w in words]
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, own in enumerate(sets):
        for j in range(i):
            shared = len(own & sets[j])
            if 100 * shared >= 75 * (len(own) + len(sets[j]) - shared):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in range(len(texts))}


@pytest.mark.parametrize("tile", [4096, 100])
def test_family_mostly_short_of_the_threshold(spark, monkeypatch, tile):
    texts = family(700, 150, 16) + family(30, 3000, 250, seed=4)
    whole = parity_bits.possible_links
    monkeypatch.setattr(ngram_join, "possible_links", lambda members, nearest: whole(members, nearest, tile))
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = components(texts)
    assert 20 < len(set(expected.values())) < 700
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
