"""The trie of conversation prefixes, compared with one built from dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tidewater.llm.conversation_trie import Parentheses, describe_trie, gather_turns

TURNS = "conv_id bigint, turns array<struct<role:string,text:string>>"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations, key=lambda c: c[0]):
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted(
        ((m[0][0], len(node), members[node[:-1]][0][0] if node else None, len(m), len(children[node]), leaves[node], saved[node],
          hashlib.sha256(",".join(str(c) for c, size in m if size == len(node)).encode()).hexdigest()) for node, m in members.items()),
        key=repr)


def made_up_conversations(seed, n):
    """Conversations that the test makes up: many share openings, some are equal, some have no turns."""
    rng = random.Random(seed)
    out = []
    for conv_id in rng.sample(range(10 * n), n):
        turns = [("user", "hello") if rng.random() < 0.5 else (rng.choice(["user", None, "a"]), rng.choice([None, "", "ab", "éé", "x" * 50]))
                 for _ in range(rng.choice([0, 1, 2, 2, 3, 8]))]
        out.append((conv_id, turns if turns or rng.random() < 0.5 else None))
    return out


@pytest.mark.parametrize("shards", [1, 4, 25])
def test_trie_equals_plain_one_however_it_is_cut(spark, shards):
    equal = [(100_000 + i, [("user", "hello"), ("assistant", "hi")]) for i in range(200)]
    conversations = made_up_conversations(shards, 120) + equal
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(shards))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = describe_trie(spark.createDataFrame(conversations, TURNS)).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, found), key=repr) == plain_trie(conversations)


def test_no_conversations(spark):
    assert describe_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_turns_are_ordered_and_nulls_have_a_place(spark):
    # Made-up turns: out of order, with a NULL number, repeated, and without a conversation.
    rows = [(1, 2, "user", "c", 0), (1, None, "user", "a", 0), (1, 1, None, "b", 0), (1, 2, "user", "c", 0), (None, 0, "user", "lost", 0), (2, 0, "user", None, 0)]
    found = gather_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, turns int"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("user", "a"), ("", "b"), ("user", "c"), ("user", "c")], 2: [("user", "")]}


def test_parentheses_find_their_partners():
    rng = random.Random(0)
    for _ in range(200):
        steps, depth = [1], 1
        while depth:
            step = 1 if rng.random() < 0.48 and len(steps) < 200 else -1
            steps.append(step)
            depth += step
        stack, closing, parents, number = [], {}, [], 0
        for i, step in enumerate(steps):
            if step > 0:
                parents.append(stack[-1] if stack else -1)
                stack.append(number)
                number += 1
            else:
                closing[stack.pop()] = i
        tree = Parentheses(np.array(steps))
        assert tree.closing().tolist() == [closing[i] for i in range(number)]
        assert tree.parents().tolist() == parents
