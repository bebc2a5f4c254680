"""The tree of conversation beginnings against a plain search. All turns are made up for the tests."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from fleetlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain_tree(told):
    """All nodes as a dictionary from sequences of turns to the expected columns."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(told.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * words
    return [
        (
            own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node],
            saved[node], sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, own in members.items()
    ]


def _conversations():
    """Conversations that branch off others at random places, some of them long, and copies."""
    rng, told = random.Random(4), {}
    for conv_id in range(90):
        base = told[rng.choice(list(told))] if told and rng.random() < 0.7 else ()
        start = base[: rng.randint(0, len(base))]
        more = tuple((rng.choice("ab"), rng.choice(["one two", "", "x\ty", "é ß"])) for _ in range(rng.choice([0, 1, 3, 40])))
        told[conv_id] = start + more
    return told


@pytest.mark.parametrize("height", [2, 5, 32])
def test_nodes_equal_a_plain_search(spark, monkeypatch, height):
    told = _conversations()
    rows = [(c, i, role or None, text or None) for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    every = spark.createDataFrame([(c,) for c in [*told, 3]], "conv_id long")
    monkeypatch.setattr(conversations.prefix_tree, "__defaults__", (None, height))
    found = conversations.shared_beginnings(turns, every).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_plain_tree(told), key=str)


def test_odd_rows(spark):
    rows = [(1, None, "u", "b"), (1, 0, "u", "a"), (1, 0, "u", "a"), (2, 5, None, None), (None, 0, "u", "a")]
    found = conversations.shared_beginnings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_plain_tree({1: (("u", "b"), ("u", "a"), ("u", "a")), 2: (("", ""),)}), key=str)


def test_empty_table(spark):
    assert conversations.shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0
