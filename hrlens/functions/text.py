"""Text cleaning expressions.

All functions take and return ``Column`` objects built from Spark built-ins,
so they stay inside whole-stage code generation.

``trim`` strips spaces only (not tabs), matching Spark's ``trim``.
Title case follows Spark's ``initcap``: a letter at the start or after a
space is upper-cased and every other letter is lower-cased.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(c: Column) -> Column:
    return c.cast("string")


def trimmed(c: Column) -> Column:
    """Trimmed text; NULL stays NULL and blank stays ``''``."""
    return F.trim(as_text(c))


def blank_to_null(c: Column) -> Column:
    """Trimmed text with ``''`` turned into NULL."""
    return F.nullif(trimmed(c), F.lit(""))


def squeeze(c: Column) -> Column:
    """Underscores become spaces and whitespace runs collapse to one space."""
    return F.regexp_replace(F.replace(c, F.lit("_"), F.lit(" ")), r"\s+", " ")


def title_case(c: Column, acronyms: Sequence[str] = ()) -> Column:
    """Title case, except that a whole value equal to an acronym stays upper."""
    if not acronyms:
        return F.initcap(c)
    upper = F.upper(c)
    return F.when(upper.isin(*acronyms), upper).otherwise(F.initcap(c))


def match_key(c: Column) -> Column:
    """Lookup key for vocabularies: trimmed and lower-cased."""
    return F.lower(trimmed(c))


def map_label(c: Column, vocab: Mapping[str, Sequence[str]], otherwise: Column | None = None) -> Column:
    """Maps recognised spellings to their label.

    ``vocab`` maps each label to its lower-cased spellings. Unrecognised values
    give ``otherwise`` (NULL by default).
    """
    key = match_key(c)
    expr = None
    for label, spellings in vocab.items():
        cond = key.isin(*spellings)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return otherwise if otherwise is not None else F.lit(None).cast("string")
    return expr.otherwise(otherwise) if otherwise is not None else expr


def map_open_label(
    c: Column,
    vocab: Mapping[str, Sequence[str]],
    *,
    space_underscores: bool = False,
    blank_as_null: bool = False,
) -> Column:
    """Maps recognised spellings; other values are trimmed and title-cased.

    With ``space_underscores`` the fallback turns underscores into spaces first.
    With ``blank_as_null`` a NULL or blank value gives NULL instead of ``''``.
    """
    fallback = trimmed(c)
    if space_underscores:
        fallback = F.replace(fallback, F.lit("_"), F.lit(" "))
    fallback = F.initcap(fallback)
    if blank_as_null:
        fallback = F.when(F.coalesce(trimmed(c), F.lit("")) != "", fallback)
    return map_label(c, vocab, otherwise=fallback)
