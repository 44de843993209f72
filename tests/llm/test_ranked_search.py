"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rsvpflow.llm import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def expected(docs, items, k):
    found = [Counter(terms(d)) for d in docs]
    sizes = [f.total() for f in found]
    n_docs, all_terms = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(t for f in found for t in f)
    out = []
    for item_id, item in enumerate(items):
        scores = []
        for doc_id, (f, n) in enumerate(zip(found, sizes)):
            m = 75 + 25 * n * n_docs // max(all_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * f[t] // (1000 * f[t] + 12 * m)) for t in terms(item) if f[t])
            scores.append((-score, doc_id))
        out += [(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k]) if s]
    return out


def made_up_documents():
    """Made up for the test: texts of all lengths over common and rare words, copies, and empty ones."""
    draw = random.Random(3)
    words = [f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    chances = [1 / (i + 1) for i in range(300)]
    docs = ["-".join(draw.choices(words, chances, k=int(1.5 ** draw.randint(0, 15)))) for _ in range(400)]
    return docs + [docs[5]] * 50 + ["", None, "?!", "İ ſ K x", "w3 " * 3000]


@pytest.mark.parametrize("size, leaf", [(1 << 21, 16), (2000, 2)])
def test_ranks_equal_brute_force(spark, texts, monkeypatch, size, leaf):
    monkeypatch.setattr(ranked_search, "TREE_TERMS", size)
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 4000)
    docs = made_up_documents()
    items = [*docs[:25], "W0É w5 w5 w5", "nowhere", "", None, "k x"]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = ranked_search.rank_documents(texts(docs).repartition(3), rows, k=7)
    assert sorted(map(tuple, found.collect())) == expected(docs, items, 7)


def test_search_leaves_subtrees_out():
    """Documents that share only frequent terms with a query are not scored once better ones are known."""
    queries = ranked_search.Queries.of([{0: 1, 1: 1000}])
    sequences = [np.array([0, 2 + i % 4]) for i in range(1000)] + [np.array([0, 1])] * 40
    tree = ranked_search.TermTree(
        list(range(1040)), np.full(1040, 100), sequences, [np.array([1, 1])] * 1040, 10)
    leaders = ranked_search.Leaders(1, 20)
    assert tree.search(queries, leaders) < 100
    assert [b[2] for b in leaders.best[0]] == list(range(1000, 1020))


def test_empty_tables(spark, texts):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(texts([]), items).count() == 0
    assert ranked_search.rank_documents(texts(["a"]), items.limit(0)).count() == 0
    assert ranked_search.rank_documents(texts([None, ""]), items).count() == 0
