"""Ranked lexical search against scores worked out document by document."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import floor, log

import pytest

from canopy.llm import lexical_search, textbatch

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)]
    n_docs, all_terms = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for item, text in items:
        if item is not None:
            asked[item] |= set(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for doc, c in counts:
            length = 10 + 90 * c.total() * n_docs // all_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in wanted & set(c))
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [1000, 7])
def test_ranks_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(textbatch, "RUN_BYTES", 2000)
    rng = random.Random(1)
    words = [f"{rng.choice(['Äpfel', 'word', 'ZOO'])}{i}" for i in range(120)]

    def text(n):
        return rng.choice([" ", ", ", "-"]).join(rng.choice(words[:rng.choice([5, 40, 120])]) for _ in range(n))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(400)]
    docs += [(1000 + i, "zoo1 word2 ZOO1") for i in range(40)] + [(2000, "word3 " * 20_000), (2001, None), (2002, ""), (2003, " ?!"), (None, "word1"), (5, "word1")]
    items = [(i, text(rng.randrange(1, 12))) for i in range(30)] + [(30, None), (31, ""), (None, "word1"), (32, "absent"), (33, "zoo1"), (33, "Word2 zoo1"), (34, "word3")]
    got = lexical_search.best_documents(spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, item_id string").repartition(3),
                                        spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string"), 10, at_once)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "word")], none.schema)
    assert lexical_search.best_documents(none, one).isEmpty()
    assert lexical_search.best_documents(one, none).isEmpty()
