"""Helpers for rendering Python values and identifiers as Spark SQL."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | int | float | Decimal | date | None) -> str:
    """Render ``value`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def identifier(name: str) -> str:
    """Quote ``name`` so that it can contain spaces, dots or keywords."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable) -> str:
    """Build an IN predicate for ``expression``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def case_when(rules: Iterable[tuple[str, str]], otherwise: str) -> str:
    """Build a CASE that returns the label of the first matching (label, condition) rule. Null doesn't match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for DataFrame methods that don't accept expression strings."""
    return [expr(expression) for expression in expressions]
