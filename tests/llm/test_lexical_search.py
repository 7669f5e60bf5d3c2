"""Ranked search, against scores of every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from postmood.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def all_scores(docs, queries, top):
    """(item, rank, doc_id, score) from the scores of all pairs."""
    held = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(term for _, c in held for term in c)
    for item, text in queries:
        found = []
        for i, counts in held:
            norm = 100 - 25 + 25 * sum(counts.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * norm))
                        for t in TERM.findall((text or "").translate(UPPER)))
            if score > 0 and i is not None:
                found.append((-score, i))
        yield from ((item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:top]))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(7)
    words = np.array([f"W{i}" for i in range(400)] + ["Été", "漢字", "don't", "a-b"])
    common = 1 / np.arange(1, len(words) + 1)
    draw = lambda n: " ".join(rng.choice(words, n, p=common / common.sum()))
    docs = [(i, draw(int(rng.integers(1, 60)))) for i in range(1500)]
    docs += [(i, docs[0][1]) for i in range(1500, 1600)] + [(3, docs[3][1]), (1600, None), (1601, ""), (1602, "?!"), (None, draw(30))]
    return docs, [(i, draw(12)) for i in range(30)] + [(30, docs[0][1]), (31, None), (32, "nowhere"), (33, "w0 w0 w0")]


def test_ranks_equal_scores_of_all_pairs(spark, texts):
    docs, queries = texts
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    items = spark.createDataFrame(queries + queries[:2], "item_id long, text string")
    want = sorted(all_scores(docs, queries, 20))
    assert sorted(map(tuple, lexical_search.rank_documents(table, items).collect())) == want
    small = lexical_search.rank_documents(table, items, terms_at_once=100, block_postings=3000)
    assert sorted(map(tuple, small.collect())) == want


def test_lists_are_read_to_any_depth(texts):
    rng = np.random.default_rng(8)
    doc, term = np.divmod(rng.choice(300 * 9, 1500, replace=False), 9)
    impact = rng.integers(1, 6, 1500)
    block = lexical_search.Block(lexical_search.pa.array(range(300)), doc, term, impact, 9)
    scores = np.bincount(doc[term < 7], impact[term < 7] * 3, 300)
    want = sorted((-s, i) for i, s in enumerate(scores) if s)[:20]
    for depth in (1, 7, 5000):
        best, score = block.best(np.arange(7), np.full(7, 3), 20, depth)
        assert list(zip((-score).tolist(), best.tolist())) == want


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert lexical_search.rank_documents(docs, items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0
