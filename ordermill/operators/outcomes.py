"""Outcome labels and constraints shared by the loads.

The staging, dimension and fact loads assign each candidate row an `outcome`, plus a `reject_reason`
if rejected. A job derives the rows to append, the rejects and the counts from that one DataFrame.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column

from ordermill.functions.sql import (
    all_matching_labels,
    first_matching_label,
    literal,
    named_columns,
)

IS_INSERTED = "outcome = 'inserted'"
IS_REJECTED = "outcome = 'rejected'"


class Constraint(NamedTuple):
    """A column constraint. `broken` is the SQL predicate that matches violating rows."""

    rule: str
    column: str
    broken: str

    @property
    def label(self) -> str:
        return f"{self.rule}:{self.column}"


def not_null(column: str) -> Constraint:
    return Constraint("not_null", column, f"{column} IS NULL")


def first_violation_sql(constraints: Iterable[Constraint]) -> str:
    """Return SQL for the label of the first constraint that a row violates, or null."""
    return first_matching_label(
        (constraint.broken, constraint.label) for constraint in constraints
    )


def all_violations_sql(constraints: Iterable[Constraint]) -> str:
    """Return SQL for the labels of all constraints that a row violates, joined with ';'."""
    return all_matching_labels(
        (constraint.broken, constraint.label) for constraint in constraints
    )


def count_outcomes(*outcomes: str, suffix: str = "_rows") -> list[Column]:
    """Return aggregates that count the rows with each outcome, named `<outcome><suffix>`."""
    return named_columns(
        {f"{o}{suffix}": f"count_if(outcome = {literal(o)})" for o in outcomes}
    )
