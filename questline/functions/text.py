"""String expressions: name normalisation and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_name(col: Column) -> Column:
    """Lower-case, then keep only ``a-z`` and ``0-9``.

    Non-ASCII letters are dropped, so a name made only of them normalises to
    the empty string; callers treat an empty norm as matching nothing.
    """
    return F.regexp_replace(F.lower(col), "[^a-z0-9]", "")


def nonempty_norm(col: Column) -> Column:
    """``norm_name`` with the empty result turned into NULL (never matches)."""
    n = norm_name(col)
    return F.when(F.length(n) > 0, n)


def html_escape(col: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` as HTML entities (``&`` first)."""
    return F.replace(
        F.replace(F.replace(col, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
        F.lit(">"),
        F.lit("&gt;"),
    )


def truncate(col: Column, length: int) -> Column:
    """The first ``length`` characters, NULL kept."""
    return F.substring(col, 1, length)
