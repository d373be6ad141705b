"""Helpers for building SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(
    expressions: Mapping[str, str] | None = None, /, **extra: str
) -> list[Column]:
    """Build aliased columns for `select` or `agg` from a mapping of names to SQL expressions."""
    return [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {**(expressions or {}), **extra}.items()
    ]


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Check whether `value` exactly matches a string in `choices`; false for null."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list})) IS TRUE" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR; false if there are none."""
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def all_matching_labels(cases: Iterable[tuple[str, str]]) -> str:
    """Concatenate the labels of all matching (condition, label) pairs, separated by ';'."""
    labels = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)" for condition, label in cases
    )
    return f"concat_ws(';', {labels})" if labels else "''"


def first_matching_label(
    cases: Iterable[tuple[str, str]], otherwise: str | None = None
) -> str:
    """Return the label of the first matching (condition, label) pair."""
    fallback = "CAST(NULL AS STRING)" if otherwise is None else literal(otherwise)
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in cases
    )
    return f"CASE {branches} ELSE {fallback} END" if branches else fallback


def grouping_label(*columns: str) -> str:
    """Label a cube row with its comma-separated grouping columns, or 'all' for the grand total."""
    labels = ", ".join(f"IF(grouping({c}) = 0, {literal(c)}, NULL)" for c in columns)
    return f"IF(coalesce({labels}) IS NULL, 'all', concat_ws(',', {labels}))"


def evaluate_once(expressions: Mapping[str, str]) -> str:
    """Wrap expensive expressions in a one-row generator so later filters don't re-evaluate them.

    Predicate pushdown through a projection inlines each referenced expression, once per reference.
    Spark can't do that with the output of a generator.
    """
    return f"stack(1, {', '.join(expressions.values())}) AS ({', '.join(expressions)})"
