"""Date and number parsing expressions.

Parsing never raises: a value that fits no accepted layout becomes NULL, so
one bad row cannot abort a job over billions of rows. ``strict_date`` is the
opt-in variant that fails loudly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hrlens.functions.text import trimmed
from hrlens.functions.vocab import DATE_FORMATS, DATE_SENTINELS

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_date(
    c: Column,
    formats: Sequence[str] = DATE_FORMATS,
    sentinels: Sequence[str] = DATE_SENTINELS,
) -> Column:
    """First layout in ``formats`` that reads the whole trimmed value as a real date.

    Blank text and the sentinel strings give NULL, and so does text that no
    layout reads (``4/5/2024``, ``2024-4-5``, ``2024-02-30``).
    """
    text = trimmed(c)
    text = F.when(~text.isin("", *sentinels), text)
    return F.coalesce(*[_guarded_parse(text, fmt) for fmt in formats])


def _guarded_parse(text: Column, fmt: str) -> Column:
    """``try_to_date`` attempted only when the value holds every separator of the layout.

    A value without the layout's separators cannot match it, so the guard
    never changes a result; it skips a failed parse, which is costly.
    """
    separators = sorted({ch for ch in fmt if not ch.isalpha()})
    parsed = F.try_to_date(text, fmt)
    if not separators:
        return parsed
    guard = None
    for ch in separators:
        cond = F.instr(text, ch) > 0
        guard = cond if guard is None else guard & cond
    return F.when(guard, parsed)


def strict_date(
    c: Column,
    formats: Sequence[str] = DATE_FORMATS,
    sentinels: Sequence[str] = DATE_SENTINELS,
) -> Column:
    """Like ``parse_date`` but raises when a non-missing value fits no layout."""
    text = trimmed(c)
    text = F.when(~text.isin("", *sentinels), text)
    parsed = parse_date(c, formats, sentinels)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable date: "), text)).cast("date"),
    ).otherwise(parsed)


def iso_date(c: Column) -> Column:
    """Trimmed ``yyyy-MM-dd`` value, else NULL."""
    return F.try_to_date(trimmed(c), "yyyy-MM-dd")


def month_of(d: Column) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(d, "month")


def parse_number(c: Column, strip_commas: bool = False) -> Column:
    """Trimmed numeric text as DOUBLE; anything else (``$5``, ``NULL``) is NULL."""
    text = trimmed(c)
    if strip_commas:
        text = F.regexp_replace(text, ",", "")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_int(c: Column) -> Column:
    """Integer from text: ``' 14 '`` and ``14.0`` give 14; fractions truncate toward zero."""
    return parse_number(c).try_cast("int")


def elapsed_days(start: Column, end: Column, condition: Column | None = None) -> Column:
    """Days from ``start`` to ``end`` when both exist and ``end`` is not earlier."""
    ok = start.isNotNull() & end.isNotNull() & (end >= start)
    if condition is not None:
        ok = ok & condition
    return F.when(ok, F.datediff(end, start))


def repair_end(start: Column, end: Column) -> Column:
    """NULLs an end date that lies before its start; keeps it when start is NULL."""
    return F.when(start.isNotNull() & end.isNotNull() & (end < start), F.lit(None).cast("date")).otherwise(end)
