"""Spark SQL expression builders for membership tests and lookups against small, static code lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(value: int | float | str | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def array_literal(values: Iterable[int | str]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(column: str, values: Iterable[int | str]) -> str:
    """Build a null-safe ``IN`` predicate that is false for null input."""
    return f"coalesce({column} IN ({', '.join(map(literal, values))}), false)"


def decode_label(column: str, labels: Mapping[int | str, str]) -> str:
    """Map a code to its label, returning null for null or unknown codes."""
    branches = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE {column} {branches} END"


def resolve_alias(column: str, aliases: Mapping[str, str] | None) -> str:
    """Map a name to its alias, falling back to the original name."""
    return f"coalesce({decode_label(column, aliases)}, {column})" if aliases else column
