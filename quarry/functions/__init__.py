"""Column expressions shared by the jobs: parsing, normalising, tokenising, rules."""

from quarry.functions.parsing import (
    parse_event_ts,
    parse_int32,
    trim_spaces,
    trim_lower,
    utc_date,
)
from quarry.functions.tokens import first_char, line_pieces, piece_token, split_lines
from quarry.functions.rules import Rule, tag_rules

__all__ = [
    "Rule",
    "first_char",
    "line_pieces",
    "parse_event_ts",
    "parse_int32",
    "piece_token",
    "split_lines",
    "tag_rules",
    "trim_lower",
    "trim_spaces",
    "utc_date",
]
