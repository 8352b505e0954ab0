"""Helpers for formatting SQL identifiers and literals.

Every ``Column`` operator makes a JVM call, which adds up to seconds over a hundred features. A SQL string needs
only one call for the whole expression, so code for wide tables builds SQL strings instead.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(text: str) -> str:
    """Format a string as an escaped SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_sql(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"cast(array({', '.join(map(text_sql, values))}) as array<string>)"


def double_sql(value: float | None) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Format finite numbers as a single SQL array constant that is cheap to plan regardless of its length."""
    return f"from_json('{[float(value) for value in values]}', 'array<double>')"
