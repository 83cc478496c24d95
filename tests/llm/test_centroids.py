"""Exact clustering against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

from questline.llm.centroids import cluster_vectors

DDL = "vec_id bigint, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, width):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (away(v, centres[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        centres = [[sum(x) // len(x) for x in zip(*groups[c])] if c in groups else centre for c, centre in enumerate(centres)]
    found = [(i, nearest(v), away(v, centres[nearest(v)])) for i, v in kept]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    of = lambda c: sum(d for _, k, d in found if k == c)
    return [(i, c, d, of(c), sum(x[2] for x in found), digest[c]) for i, c, d in found]


def by_text(rows):
    return sorted(map(str, rows))


def test_equals_plain_clustering(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(150)]
    rows += [rows[7], rows[7], (None, [0.5] * 4), (None, None), (900, None), (901, [1.0] * 3), (902, [1.0, None, 1.0, 1.0])]
    rows += [(903, [math.nan, 1.0, 1.0, 1.0]), (904, [math.inf, 1.0, 1.0, 1.0]), (905, [0.0] * 4), (906, [])]
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows], DDL)
    stored = [(r.vec_id, r.embedding) for r in vectors.collect()]  # as single-precision numbers
    for clusters, rounds in ((6, 5), (2, 1), (400, 2)):
        found = cluster_vectors(vectors.repartition(5), clusters=clusters, rounds=rounds, width=4)
        assert by_text(map(tuple, found.collect())) == by_text(plain_clusters(stored, clusters, rounds, 4))


def test_no_vectors_give_no_clusters(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None, "x")], DDL)).collect() == []
