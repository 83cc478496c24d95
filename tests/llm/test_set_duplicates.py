"""Groups of similar shingle sets against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from questline.llm import set_duplicates
from questline.llm.set_duplicates import near_sets, similar_links


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingle_set(text):
    words = [w for w in low(text).replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: families of copies with more and more words changed, short, empty and odd ones."""
    pick = random.Random(6)
    words = [f"w{n}" for n in range(500)]
    rows = []
    for size in (30, 80, 300):
        for _ in range(4):
            text = pick.choices(words, k=size)
            for _ in range(12):
                rows.append(" ".join(text))
                text = [pick.choice(words) if pick.random() < 0.025 else w for w in text]
    rows += rows[:4] + [rows[9].upper(), "", None, " \n", None, "one", "One", "one two", "two one", "é  É", "é É", "x " * 3000, "x " * 40]
    pick.shuffle(rows)
    return dict(enumerate(rows, 10))


def groups_of(texts):
    sets = {k: shingle_set(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k], group[k] == k) for k in texts}


@pytest.mark.parametrize("block", [1 << 21, 500])
def test_groups_equal_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(set_duplicates, "BLOCK_SHINGLES", block)
    docs = spark.createDataFrame([(k, t, "clash", "clash") for k, t in texts.items()], "doc_id bigint, text string, node string, family string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_sets(docs).collect()}
    assert found == groups_of(texts)


def test_rows_without_keys_and_repeated_rows(spark):
    same, other = "a b c d e f", "g h i j"
    rows = [(7, same), (7, same), (None, same), (None, other), (3, "k l m"), (None, None), (4, None)]
    found = near_sets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (7, 4, 7, True), (7, 4, 7, True), (None, 4, 7, False), (None, 2, None, True), (3, 1, 3, True), (None, 0, None, True), (4, 0, 4, True),
    ]))
    assert near_sets(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_links_connect_what_all_pairs_connect():
    pick = np.random.default_rng(4)
    base = [pick.integers(0, 1 << 60, 200, dtype=np.uint64) for _ in range(5)]
    sets = [np.unique(np.r_[base[n % 5][: 200 - n % 23], pick.integers(0, 1 << 60, n % 17, dtype=np.uint64)]) for n in range(120)]
    close = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))
    group = list(range(120))
    for a, b in [(a, b) for a in range(120) for b in range(a) if close(sets[a], sets[b])]:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    links = similar_links(sets)
    assert all(close(sets[a], sets[b]) for a, b in links)
    assert len(links) == 120 - len(set(group))
