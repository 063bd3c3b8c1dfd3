"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    """A join condition equating columns pairwise with nulls equal."""
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond
