"""Column expressions for cleaning raw HR extracts."""

from hrlens.functions.bands import band, flag, ordinal
from hrlens.functions.parsing import (
    elapsed_days,
    iso_date,
    month_of,
    parse_date,
    parse_int,
    parse_number,
    repair_end,
    strict_date,
)
from hrlens.functions.text import (
    blank_to_null,
    map_label,
    map_open_label,
    match_key,
    squeeze,
    title_case,
    trimmed,
)

__all__ = [
    "band",
    "blank_to_null",
    "elapsed_days",
    "flag",
    "iso_date",
    "map_label",
    "map_open_label",
    "match_key",
    "month_of",
    "ordinal",
    "parse_date",
    "parse_int",
    "parse_number",
    "repair_end",
    "squeeze",
    "strict_date",
    "title_case",
    "trimmed",
]
