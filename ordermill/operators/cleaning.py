"""Clean order lines: drop invalid rows, deduplicate and cast columns to their target types.

Lines that already have the `flag_duplicates` columns, such as the audit output, are cleaned in a
plain scan. A rule is skipped if its columns are missing from the input.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from ordermill.functions import parsing
from ordermill.functions.sql import evaluate_once, literal, named_columns
from ordermill.operators.readings import SIGNED_COLUMNS, sign_violation_sql
from ordermill.operators.repeats import flag_duplicates
from ordermill.rules import DUPLICATE_DROP_REASON
from ordermill.schema import ORDER_COLUMNS

_NUMBERS = {column: f"{column}_number" for column in SIGNED_COLUMNS}


def _with_drop_reason(lines: DataFrame) -> DataFrame:
    numeric_exprs = {
        name: parsing.parse_column(c)
        for c, name in _NUMBERS.items()
        if c in lines.columns
    }
    duplicate_sql = f"IF(has_better_copy, {literal(DUPLICATE_DROP_REASON)}, NULL)"
    reason_sql = (
        f"coalesce({sign_violation_sql(lines.columns, '_number')}, {duplicate_sql})"
    )
    parsed = flag_duplicates(lines).select("*", *named_columns(numeric_exprs))
    return parsed.selectExpr("*", evaluate_once({"drop_reason": reason_sql}))


def _build_typed_columns(
    lines: DataFrame, parsed_columns: Mapping[str, str]
) -> list[Column]:
    exprs = {
        column: parsing.parse_column(column) for column in parsing.COLUMN_PARSERS
    } | dict(parsed_columns)
    exprs["postal_code"] = parsing.padded_postal_code("postal_code")
    return named_columns(
        {c: exprs.get(c, c) for c in ORDER_COLUMNS if c in lines.columns}
    )


def normalize_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast the order columns and pad postal codes without dropping any lines."""
    return lines.select("ingest_ord", *extra_columns, *_build_typed_columns(lines, {}))


def classify_lines(lines: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Normalize every line as in `normalize_lines` and add `drop_reason` (null if kept)."""
    typed_columns = _build_typed_columns(lines, _NUMBERS)
    return _with_drop_reason(lines).select(
        "ingest_ord", *extra_columns, *typed_columns, "drop_reason"
    )


def clean_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the retained lines with `ingest_ord`, `extra_columns` and the typed order columns."""
    return (
        classify_lines(lines, *extra_columns)
        .where("drop_reason IS NULL")
        .drop("drop_reason")
    )


def get_dropped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines dropped by cleaning, with their raw values and `drop_reason`."""
    dropped = _with_drop_reason(lines).where("drop_reason IS NOT NULL")
    return dropped.drop(*_NUMBERS.values())


def reconcile_audit_with_cleaning(audited: DataFrame) -> DataFrame:
    """Aggregate row counts and sales by audit verdict and cleaning outcome."""
    return (
        classify_lines(audited, "verdict")
        .groupBy("verdict", *named_columns(outcome="coalesce(drop_reason, 'Kept')"))
        .agg(
            *named_columns(
                row_count="count(*)", total_sales="CAST(sum(sales) AS DECIMAL(38, 4))"
            )
        )
    )
