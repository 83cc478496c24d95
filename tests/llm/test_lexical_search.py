"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from questline.llm import lexical_search
from questline.llm.lexical_search import Treap, ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(terms(t))
    out = set()
    for item, wanted in asked.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c), doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with very common and rare words, ties, odd characters and a very long one."""
    pick = random.Random(8)
    words = [f"w{n}" for n in range(300)]
    some = lambda n: " ".join(pick.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, some(pick.randint(1, 90))) for i in range(400)]
    docs += [(1000 + i, docs[i][1]) for i in range(20)] + [(2000, None), (2001, ""), (2002, " -- "), (2003, "Ünder_scored É w1-w2\x00w3"), (2004, some(20000)), (None, "w1 w2")]
    items = [(i, some(12)) for i in range(30)] + [(31, None), (32, "absent"), (33, "Ünder W3 w299"), (34, ""), (None, "w7"), (1, "w5 w250"), (35, some(3000))]
    return docs, items


@pytest.mark.parametrize("postings,terms_held", [(1 << 20, 1 << 18), (700, 40)])
def test_equals_scoring_every_document(spark, texts, monkeypatch, postings, terms_held):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "PART_TERMS", terms_held)
    docs, items = texts
    tables = [spark.createDataFrame([(*r, 1) for r in rows], f"{key} bigint, text string, score int") for key, rows in (("doc_id", docs), ("item_id", items))]
    found = [tuple(r) for r in ranked(tables[0], tables[1]).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_ranking(docs, items, 10)


def test_search_opens_few_ranges():
    """With a rare term among common ones, most documents stay unopened."""
    pick = np.random.default_rng(2)
    rows = np.r_[pick.integers(0, 50, 40_000), 3000, 3000]
    columns = np.r_[np.arange(40_000) // 10, 17, 2900]
    pairs = np.unique(np.c_[rows, columns], axis=0)
    treap = Treap.built(pairs[:, 0], pairs[:, 1], np.ones(len(pairs), dtype=np.int64), np.full(4000, 100))
    found, scores = treap.best(np.array([3, 3000]), np.array([5, 9000]), 2)
    assert set(found.tolist()) == {17, 2900} and len(scores) == 2


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked(docs, items).collect() == []
    assert ranked(spark.createDataFrame([(1, "a")], docs.schema), items.limit(0)).collect() == []
