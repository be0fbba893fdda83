"""Ratios, flags and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null for a null or zero divisor.

    NaN in either operand gives NaN.  Never raises, with or without ANSI mode.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def is_finite(value: Column) -> Column:
    """True for a number; false for NaN, the infinities and null."""
    return F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(False))


def threshold_flag(value: Column, threshold: float) -> Column:
    """1 where ``value > threshold``, else 0 (null included)."""
    return F.when(value > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def bands(value: Column, edges: Sequence[float] = (3, 5)) -> Column:
    """Band number by strict lower edges; the first match from the top wins.

    With edges (3, 5): above 5 is band 3, above 3 is band 2, everything else,
    null included, band 1.
    """
    edges = list(edges)
    if edges != sorted(edges) or len(set(edges)) != len(edges):
        raise ValueError(f"band edges must be strictly increasing: {edges}")
    expr = None
    for band, edge in sorted(enumerate(edges, start=2), key=lambda e: -e[1]):
        cond = value > F.lit(edge)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return F.lit(1) if expr is None else expr.otherwise(F.lit(1))
