"""Evaluate a column expression once per row and reuse it.

Catalyst substitutes projected expressions into the filters above them, and
filters get no common-subexpression elimination. A decoder that refers to a
parsed payload several times would then parse it again at every reference.
``let`` binds the value to a lambda variable (a one-element ``transform``),
so each reference reads the variable instead of re-running the expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` where ``v`` is ``value`` computed once for the row."""
    return F.transform(F.array(value), body)[0]
