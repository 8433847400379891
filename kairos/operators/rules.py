"""Check the rows of a table against named rules, count the failures and set the failing rows aside."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``(rule, checked, failed)``, one row per rule also when ``df`` is empty.

    A rule is true for a good row, false for one that breaks it and NULL for one that it doesn't apply to.  All rules are
    counted in one pass.
    """
    counts = [
        F.struct(F.lit(name).alias("rule"), F.count(ok).alias("checked"), F.count_if(~ok).alias("failed")) for name, ok in rules.items()
    ]
    return df.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def failing_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """The rows that break a rule, as given, with its name in ``rule``; a row that breaks several comes once for each."""
    broken = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules.items()]))
    return df.select("*", F.explode(broken).alias("rule"))
