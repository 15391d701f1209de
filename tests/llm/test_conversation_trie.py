"""The prefix trie against one that is grown turn by turn. All conversations are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from marketmood.llm import conversation_trie as tries
from marketmood.llm.jobs import shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, words int"  # ``words`` clashes with an inner name


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text))


def grown(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * words(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = {n: ",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(n)))) for n, m in members.items()}
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    turns = [("user", "hello there"), ("assistant", "how may I help"), ("user", ""), ("", "hello there"), ("user", "a  b\tc"), ("userh", "ello there")]
    out = {i * 3 - 20: tuple(rng.choices(turns, k=rng.choice([1, 2, 2, 3, 4]))) for i in range(90)}
    out |= {1000 + i: (turns[0], turns[1]) for i in range(40)}  # a third of all are the same
    out |= {2000: tuple(turns[:2] * 60), 2001: tuple(turns[:2] * 60 + turns[2:3])}  # very long ones
    return out


@pytest.mark.parametrize("bits", [0, 2, 12])
def test_trie(spark, conversations, monkeypatch, bits):
    monkeypatch.setattr(tries, "BLOCK_BITS", bits)
    rows = [(c, None if i == 0 else i * 2, role or None, text or None, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turnless = {5000: (), 5001: ()}
    ids = spark.createDataFrame([(c,) for c in [*conversations, *turnless]], "conv_id long")
    got = shared_openings(spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 1)], SCHEMA), ids)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got.collect()) == grown(conversations | turnless)


def test_no_conversations(spark):
    trie = tries.conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.collect() == [] and tries.end_digests(trie.ends).collect() == []


def test_only_turnless(spark):
    ids = spark.createDataFrame([(7,), (4,)], "conv_id long")
    node, = tries.conversation_trie(spark.createDataFrame([], SCHEMA), ids).nodes.collect()
    assert tuple(node) == (4, 0, None, 2, 0, 1, 0)


def test_range_minimum():
    rng = np.random.default_rng(2)
    for n in (1, 2, 3, 17, 64):
        values = np.r_[-1, rng.integers(0, 5, n - 1)]
        table, rows = tries.RangeMinimum(values), np.arange(n)
        for least in range(6):
            left, right = table.extent(rows, np.full(n, least))
            for i, a, b in zip(rows, left, right):
                assert all(values[a + 1:b + 1] >= least) and a <= i <= b
                assert (a == 0 or values[a] < least) and (b == n - 1 or values[b + 1] < least)
            assert (table.between(left, right) == [values[a:b + 1].min() for a, b in zip(left, right)]).all()
