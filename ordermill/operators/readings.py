"""Parsing of raw string columns into typed values."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import parsing
from ordermill.functions.sql import (
    all_matching_labels,
    first_matching_label,
    named_columns,
)
from ordermill.rules import SIGN_RULES
from ordermill.schema import require_columns

# The measures checked by the sign rules.
SIGNED_COLUMNS = ("sales", "quantity", "profit")


def cast_columns(
    lines: DataFrame, columns: Iterable[str] = tuple(parsing.COLUMN_PARSERS)
) -> DataFrame:
    """Cast string `columns` to their target types, skipping any missing from the input."""
    input_columns = set(lines.columns)
    return lines.withColumns(
        {c: F.expr(parsing.parse_column(c)) for c in columns if c in input_columns}
    )


def parse_typed_values(lines: DataFrame) -> DataFrame:
    """Parse each line's numeric and date columns, and list the columns that failed to parse."""
    require_columns(lines, ["ingest_ord", *parsing.COLUMN_PARSERS], "Typing")
    not_null_flags = {
        f"{column}_filled": f"{column} IS NOT NULL" for column in parsing.COLUMN_PARSERS
    }
    parse_failures = all_matching_labels(
        (f"{c}_filled AND {c} IS NULL", c) for c in parsing.COLUMN_PARSERS
    )
    return cast_columns(lines.select("*", *named_columns(not_null_flags))).select(
        "ingest_ord",
        *parsing.COLUMN_PARSERS,
        *named_columns(unreadable_columns=parse_failures),
    )


def sign_violation_sql(columns: Collection[str], suffix: str = "") -> str:
    """Return SQL for the first sign rule a typed row violates, among those covered by `columns`."""
    rules = [rule for rule in SIGN_RULES if rule.columns.issubset(columns)]
    return first_matching_label(
        (rule.condition(suffix), rule.drop_reason) for rule in rules
    )
