"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape the dollar sign to prevent Spark's ${...} variable substitution.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def aliased_sql(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[str]:
    """Build `selectExpr` arguments from a mapping of aliases to SQL expressions."""
    return [
        f"{sql} AS `{alias}`"
        for alias, sql in {**(expressions or {}), **named_exprs}.items()
    ]


def aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Like `aliased_sql`, but return Columns for `groupBy` and `agg`, which do not accept SQL strings."""
    return [
        F.expr(expression) for expression in aliased_sql(expressions, **named_exprs)
    ]


def apply_template(template: str, columns: Iterable[str]) -> dict[str, str]:
    """Apply a SQL template to each column, keyed by column name: `apply_template("sum({})", ["a", "b"])`."""
    return {column: template.replace("{}", f"`{column}`") for column in columns}


def literal(value: str | date | float) -> str:
    """Format a Python value as a SQL literal. Floats are suffixed so they parse as doubles, not decimals."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(int(value))


def literals(values: Iterable[str | date | float]) -> str:
    return ", ".join(map(literal, values))


def is_in(column: str, values: Sequence[str]) -> str:
    """Build an IN predicate, which is null for a null column. With no values, it is always false."""
    return f"({column} IN ({literals(values)}))" if values else "false"


def starts_with_any(column: str, prefixes: Sequence[str]) -> str:
    return (
        "("
        + " OR ".join(f"startswith({column}, {literal(prefix)})" for prefix in prefixes)
        + ")"
    )


def case_when(rules: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ordered (label, condition) pairs, defaulting to the expression `otherwise`."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules
    )
    return f"CASE {branches} ELSE {otherwise} END"


def recode(
    column: str, values_by_label: Mapping[str, Sequence[str]], otherwise: str = "NULL"
) -> str:
    """Map column values to category labels, defaulting to the expression `otherwise`."""
    return case_when(
        ((label, is_in(column, values)) for label, values in values_by_label.items()),
        otherwise,
    )


def ratio(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null when the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def sum_columns(columns: Iterable[str]) -> str:
    """Sum columns row-wise, treating nulls as zero."""
    return "(" + " + ".join(f"coalesce({column}, 0)" for column in columns) + ")"
