"""Data-quality rules as column predicates, evaluated in one projection.

A rule is a code and a predicate that is true when the row breaks it. The
tagged row carries the codes in rule order (each at most once) as an array and
as a comma-joined string that is NULL when no rule fired.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    code: str
    breaks: Column


def _broken(rules: list[Rule]) -> list[Column]:
    return [F.when(r.breaks, F.lit(r.code)) for r in rules]


def reasons_array(rules: list[Rule]) -> Column:
    """Codes of the broken rules, in rule order; an empty array<string> when none."""
    return F.filter(F.array(*_broken(rules)), lambda c: c.isNotNull())


def tag_rules(df: DataFrame, rules: list[Rule], array_col: str, joined_col: str) -> DataFrame:
    """Add the broken-rule array and its ',' join (NULL, not '', when nothing broke).

    The join does not come from the array, so that a filter on it builds no array for each row.
    """
    joined = F.nullif(F.concat_ws(",", *_broken(rules)), F.lit(""))
    return df.withColumns({array_col: reasons_array(rules), joined_col: joined})
