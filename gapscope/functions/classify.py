"""Industry classification: map a cleaned industry code to a strategic category.

Rules are (priority, match_type, code_value, category); the matching rule with the
lowest priority wins.  ``exact`` rules need the whole code to be equal, ``prefix``
rules need the code to start with the value.  A code matching nothing, null
included, falls into ``DEFAULT_CATEGORY``.

Rules compile into one ``CASE WHEN`` chain, with no join at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapscope.config import DEFAULT_CATEGORY


@dataclass(frozen=True)
class Rule:
    priority: int
    match_type: str
    code_value: str
    category: str

    def condition(self, code: Column) -> Column:
        if self.match_type == "exact":
            return code == F.lit(self.code_value)
        if self.match_type == "prefix":
            return code.startswith(self.code_value)
        return F.lit(False)


def rules_from_rows(rows) -> tuple[Rule, ...]:
    """Rules ordered by priority from collected ``naics_rules`` rows."""
    rules = [
        Rule(int(r["priority"]), str(r["match_type"]), str(r["code_value"]), str(r["category"]))
        for r in rows
    ]
    return tuple(sorted(rules, key=lambda r: r.priority))


def _chain(code: Column, rules: tuple[Rule, ...], value, default: Column) -> Column:
    expr = None
    for rule in rules:
        cond = rule.condition(code)
        out = F.lit(value(rule))
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return default if expr is None else expr.otherwise(default)


def category_of(code: Column, rules: tuple[Rule, ...], default: str = DEFAULT_CATEGORY) -> Column:
    """Strategic category of an already-stripped code."""
    return _chain(code, rules, lambda r: r.category, F.lit(default))


def matched_priority(code: Column, rules: tuple[Rule, ...]) -> Column:
    """Priority of the deciding rule, or null when no rule matches."""
    return _chain(code, rules, lambda r: r.priority, F.lit(None).cast("bigint")).cast("bigint")
