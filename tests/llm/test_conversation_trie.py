"""The conversation trie against one built in plain Python, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from canopy.llm import conversation_trie
from canopy.llm.queries import shared_conversation_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def brute_force(rows, ids=()):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    runs = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *ids}}
    members, children = defaultdict(set), defaultdict(set)
    for conv, run in runs.items():
        for depth in range(len(run) + 1):
            members[run[:depth]].add(conv)
            if depth:
                children[run[:depth - 1]].add(run[:depth])
    leaves, saved = {}, {}
    for run in sorted(members, key=len, reverse=True):
        leaves[run] = sum(leaves[c] for c in children[run]) or 1
        saved[run] = (len(members[run]) - 1) * len(run[-1][1].encode() if run else b"") + sum(saved[c] for c in children[run])
    return {(min(own), len(run), min(members[run[:-1]]) if run else None, len(own), len(children[run]), leaves[run], saved[run],
             hashlib.sha256(",".join(str(c) for c in sorted(own) if runs[c] == run).encode()).hexdigest()) for run, own in members.items()}


def made_up_rows():
    """Conversations made up for the test: shared beginnings, one very long and one very common, and gaps."""
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["Hello", "Größe", "", None])) for c in range(60) for t in range(rng.randrange(1, 6))]
    rows += [(1000 + c, t, "user", f"same {t}") for c in range(150) for t in range(3)]
    rows += [(2000, t, "user", "x" * (t % 7)) for t in range(700)]
    return rows + [(3000, None, "user", "first"), (3000, -5, "user", "second"), (None, 1, "user", "lost"), (-7, 1, None, None)]


@pytest.mark.parametrize("walked", [50, 1 << 15])
def test_nodes_equal_brute_force(spark, walked, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_PER_PIECE", 7)
    rows, ids = made_up_rows(), [5, 4000, 4001]
    trie = conversation_trie.build_trie(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5),
                                        spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long"), walked)
    nodes = trie.nodes.join(conversation_trie.end_digests(trie.ends), "node", "left").drop("node").collect()
    empty = hashlib.sha256(b"").hexdigest()
    got = [(*r[:-1], r[-1] or empty) for r in nodes]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, ids)


def test_only_turnless_or_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shared_conversation_beginnings(none).isEmpty()
    got = shared_conversation_beginnings(none, spark.createDataFrame([(9,), (4,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,9").hexdigest())]
