"""Data-quality checks: counts of rows that break declared rules, as a report or during a write.

A rule is a condition that is true for a row that breaks it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A load would write rows that break a declared constraint."""


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule with the number of rows for which the rule's condition is true.

    Conditions follow SQL CHECK semantics: a null condition is not a violation.
    """
    if not rules:
        raise ValueError("no rules")
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    pairs = ", ".join(f"'{name}', _r{i}" for i, name in enumerate(rules))
    return agg.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)")


def observed(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """``df`` with a count of the rows that break each rule, taken while ``df`` is written."""
    counts = Observation()
    return df.observe(counts, *[F.count_if(F.coalesce(broken, F.lit(False))).alias(name)
                                for name, broken in rules.items()]), counts


def require_none(counts: Observation) -> None:
    """Raise when the finished write has met rows that break a rule."""
    broken = {name: count for name, count in counts.get.items() if count}
    if broken:
        raise ConstraintViolation(f"rows that break a constraint: {broken}")
