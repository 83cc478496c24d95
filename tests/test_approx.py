"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("accuracy", [10, 1000, 100_000])
def test_exact_percentile_equals_percentile(spark, accuracy):
    """The banded exact percentile equals Spark's one-buffer percentile, repeated values included."""
    import random

    from questline.operators.stats import percentile_cont

    rng = random.Random(7)
    cases = {
        "one": [42],
        "two": [1, 9],
        "ties": [5] * 30 + [6] * 3 + [1],
        "hot": [rng.randint(0, 10) for _ in range(2000)] + [10**12] + [rng.randint(0, 10**9) for _ in range(3000)],
        "with_nulls": [None, 3, None, 8, 8, 2],
    }
    for name, vals in cases.items():
        df = spark.createDataFrame([(v,) for v in vals], "d bigint")
        for q in (0.0, 0.5, 0.95, 1.0):
            want = df.agg(F.percentile("d", F.lit(q)).alias("p")).first()["p"]
            got = percentile_cont(df, "d", q, accuracy).first()["value"]
            assert got == want, (name, q, accuracy, got, want)
    empty = spark.createDataFrame([], "d bigint")
    assert percentile_cont(empty, "d", 0.95, accuracy).first()["value"] is None
