"""The prefix trie against one built from whole texts. The turns are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from gridjobs.llm import prefix_trie as trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, head string"
BRANCHES = "conv_id bigint, base_id bigint, head int, size string"


def _whole_texts(turns, branches):
    own = defaultdict(list)
    for conv_id, turn, role, text in turns:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items() if c is not None}
    built = {c: tuple(own.get(base, [])[:head] + own.get(c, [])[head:]) for c, base, head in branches}
    members = defaultdict(list)
    for c, sequence in sorted(built.items()):
        for d in range(len(sequence) + 1):
            members[sequence[:d]].append(c)
    rows = []
    for node, ids in members.items():
        below = [s for s in members if s[: len(node)] == node]
        rows.append((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), sum(len(s) == len(node) + 1 for s in below),
            sum(not any(len(o) == len(s) + 1 and o[: len(s)] == s for o in members) for s in below),
            sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s), sha256(",".join(str(c) for c in ids if built[c] == node).encode()).hexdigest()))
    return rows


def _trie(spark, turns, branches):
    found = trie.prefix_trie(spark.createDataFrame([(*t, 1, "clash") for t in turns], TURNS), spark.createDataFrame([(*b, "clash") for b in branches], BRANCHES))
    return sorted(map(tuple, found.collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_branches(spark, seed):
    dice = np.random.default_rng(seed)
    turns = [(c, t, ("user", "assistant")[t % 2], ("yes", "no", "é" * 5)[dice.integers(3)]) for c in range(40) for t in range(dice.integers(1, 9))]
    branches = [(c, int(dice.integers(0, 45)), int(dice.integers(0, 10))) for c in range(42)]
    assert _trie(spark, turns, branches) == sorted(_whole_texts(turns, branches), key=repr)


def test_odd_turns(spark):
    turns = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "user", None), (None, 0, "user", "a"), (10_000, 0, "user", "a")]
    branches = [(1, 1, 0), (2, None, 0), (3, 1, 9), (4, 99, 2), (10_000, 1, 1)]
    assert _trie(spark, turns, branches) == sorted(_whole_texts(turns, branches), key=repr)


def test_no_branches(spark):
    assert _trie(spark, [(1, 0, "user", "a")], []) == []


def test_clashing_fingerprints_are_noticed(spark, monkeypatch):
    monkeypatch.setattr(trie, "PRIMES", (2, 3))
    monkeypatch.setattr(trie, "MOST_SEEDS", 2)
    with pytest.raises(trie.FingerprintClash):
        _trie(spark, [(c, 0, "user", f"text {c}") for c in range(50)], [(c, c, 0) for c in range(50)])
