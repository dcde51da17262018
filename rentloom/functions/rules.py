"""Named validation rules, defined once and used both to filter rows and to report rejection reasons.

A rule set maps each rejection reason to a SQL predicate that is true for invalid rows and never
evaluates to null. Rules are listed in order of precedence.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def passes_all_rules(rules: Mapping[str, str]) -> Column:
    """Return whether the row passes every rule."""
    return F.expr(" AND ".join(f"NOT ({condition})" for condition in rules.values()))


def first_rejection_reason(rules: Mapping[str, str]) -> Column:
    """Return the first matching rejection reason, or null for a valid row."""
    return F.coalesce(
        *(F.when(F.expr(condition), reason) for reason, condition in rules.items())
    )
