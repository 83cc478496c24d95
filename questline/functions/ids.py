"""Deterministic surrogate keys.

Random UUIDs change when a task is retried, so surrogate ids are the MD5 of
a namespaced natural key laid out as a 36-character UUID string. Reruns and
retries give the same id; ids already stored are kept by the merges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_key(namespace: str, *parts: Column) -> Column:
    """``8-4-4-4-12`` hex id from ``md5(namespace | part1 | part2 ...)``."""
    key = F.concat_ws("|", F.lit(namespace), *[p.cast("string") for p in parts])
    h = F.md5(key)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
