"""Banding and ordering expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hrlens.functions.vocab import UNKNOWN_BAND, UNKNOWN_STAGE_ORDER


def band(c: Column, bands: Sequence[tuple], default: str = UNKNOWN_BAND) -> Column:
    """Labels inclusive integer ranges ``(label, lo, hi)``; ``hi=None`` is open-ended."""
    expr = None
    for label, lo, hi in bands:
        cond = (c >= lo) if hi is None else c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def ordinal(c: Column, order: Mapping[str, int], default: int = UNKNOWN_STAGE_ORDER) -> Column:
    """Position of a label in an ordered list; other labels and NULL give ``default``."""
    expr = None
    for label, pos in order.items():
        cond = c == label
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr.otherwise(F.lit(default))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
