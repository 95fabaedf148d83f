"""Spark SQL for vacancy classification: ``CASE`` expressions for ordered rule sets, and status predicates."""

from __future__ import annotations

from lotline.functions.lookups import literal, is_in
from lotline.policy import BUILDING_STATUSES, LOT_STATUSES, NOT_VACANT, RuleSet

# Each predicate matches both definite and possible vacancy.
IS_VACANT = f"VacStatus <> {literal(NOT_VACANT)}"
IS_VACANT_BUILDING = is_in("VacStatus", BUILDING_STATUSES)
IS_VACANT_LOT = is_in("VacStatus", LOT_STATUSES)


def first_matching_rule(rules: RuleSet) -> str:
    """Return the number of the first matching rule, or null. A condition that evaluates to null does not match."""
    branches = " ".join(f"WHEN {rule.condition} THEN {rule.number:d}" for rule in rules)
    return f"CASE {branches} END"


def vacancy_status(rules: RuleSet) -> str:
    """Return the status of the first matching rule, defaulting to ``NOT_VACANT``."""
    branches = " ".join(
        f"WHEN {rule.condition} THEN {literal(rule.status)}" for rule in rules
    )
    return f"CASE {branches} ELSE {literal(NOT_VACANT)} END"
