"""Row-level data quality audit that checks each raw order line for ten defect types."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import parsing
from ordermill.functions.sql import (
    all_matching_labels,
    any_of,
    first_matching_label,
    is_one_of,
    literal,
    named_columns,
)
from ordermill.operators.readings import SIGNED_COLUMNS
from ordermill.operators.repeats import flag_duplicates
from ordermill.rules import (
    DEFAULT_SETTINGS,
    DEFECTS,
    INVALID_FIX,
    INVALID_REMOVE,
    ROW_DEFECTS,
    SIGN_RULES,
    VALID,
    AuditSettings,
)
from ordermill.schema import DATE_COLUMNS, LINE_KEY, MEASURE_COLUMNS, require_columns

_NUMBER_COLUMNS = ("row_id", *MEASURE_COLUMNS)
_LINEAGE_COLUMNS = ("ingest_ord", "source_file")


class ColumnCheck(NamedTuple):
    """A configured check on one column, with a SQL predicate that is true for failing rows."""

    name: str
    column: str
    fails: str


def build_column_checks(settings: AuditSettings) -> list[ColumnCheck]:
    """Build the configured checks. They reference columns added by `_with_parsed_columns`."""

    def is_missing(column: str) -> str:
        return (
            f"`{column}_number` IS NULL"
            if column in _NUMBER_COLUMNS
            else f"`{column}` IS NULL"
        )

    def is_unexpected_category(column: str) -> str:
        return "NOT " + is_one_of(f"`{column}`", settings.valid_categories)

    check_specs = {
        "missing": (settings.mandatory_columns, is_missing),
        "negative": (settings.negative_columns, "(`{}_number` < 0) IS TRUE".format),
        "date_format": (settings.date_columns, "`{}_day` IS NULL".format),
        "category": (settings.category_columns, is_unexpected_category),
        "postal_length": (
            settings.postal_code_columns,
            lambda column: parsing.has_wrong_postal_length(f"`{column}`"),
        ),
    }
    return [
        ColumnCheck(name, column, build_predicate(column))
        for name, (columns, build_predicate) in check_specs.items()
        for column in dict.fromkeys(columns)
    ]


def _with_parsed_columns(
    lines: DataFrame, numeric_columns: Iterable[str], date_columns: Iterable[str]
) -> DataFrame:
    """Add `<column>_number` and `<column>_day`, so that each string is parsed only once."""
    parse_exprs = {
        f"{column}_number": parsing.number(f"`{column}`") for column in numeric_columns
    }
    parse_exprs |= {
        f"{c}_number": parsing.parse_column(c)
        for c in _NUMBER_COLUMNS
        if c in lines.columns
    }
    parse_exprs |= {
        f"{column}_day": parsing.strict_date(f"`{column}`") for column in date_columns
    }
    return lines.select("*", *named_columns(parse_exprs))


def _build_row_checks(lines: DataFrame, settings: AuditSettings) -> list[ColumnCheck]:
    """Build the configured row audit checks and validate that `lines` has the required columns."""
    checks = [
        check for check in build_column_checks(settings) if check.name != "negative"
    ]
    required = (*_LINEAGE_COLUMNS, *LINE_KEY, *SIGNED_COLUMNS, *DATE_COLUMNS)
    require_columns(
        lines, [*required, *(check.column for check in checks)], "The audit"
    )
    return checks


def _lenient_date(column: str) -> str:
    return f"coalesce({column}_day, {parsing.parse_fallback_date(column)})"


def flag_row_defects(
    lines: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add a flag for each defect detectable from a single row, and the resulting `verdict`.

    Each date column also gets `<column>_solution`: the date as dd-MM-yyyy, or null if invalid.
    This is a stateless projection, so it also works on streaming DataFrames.
    """
    checks = _build_row_checks(lines, settings)

    def fails_any(name: str) -> str:
        return any_of(check.fails for check in checks if check.name == name)

    conditions = {
        **{rule.defect: rule.condition("_number") for rule in SIGN_RULES},
        "missing_values": fails_any("missing"),
        "invalid_dates": fails_any("date_format"),
        "order_after_ship": f"{_lenient_date('order_date')} > {_lenient_date('ship_date')}",
        "unexpected_category": fails_any("category"),
        "postal_length": fails_any("postal_length"),
    }
    flags = {
        defect.flag: f"({conditions[defect.name]}) IS TRUE" for defect in ROW_DEFECTS
    }
    corrections = {
        f"{column}_solution": parsing.format_date(f"`{column}_day`")
        for column in settings.date_columns
    }
    verdict = first_matching_label(
        [
            (
                any_of(d.flag for d in ROW_DEFECTS if d.calls_for_removal),
                INVALID_REMOVE,
            ),
            (
                any_of(d.flag for d in ROW_DEFECTS if not d.calls_for_removal),
                INVALID_FIX,
            ),
        ],
        otherwise=VALID,
    )
    lines = lines.drop(*flags, *corrections, "verdict")
    parsed = _with_parsed_columns(lines, (), (*DATE_COLUMNS, *settings.date_columns))
    flagged = parsed.select("*", *named_columns(flags | corrections)).drop(
        *parsed.columns[len(lines.columns) :]
    )
    return flagged.select("*", *named_columns(verdict=verdict))


def audit_lines(
    lines: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full audit, adding all ten defect flags, a verdict and proposed corrections to each line.

    `defect_types` and `defect_columns` list the defects and affected columns, separated by ';'.
    Each invalid date gets its own entry. Results from a previous audit are overwritten.
    """
    _build_row_checks(lines, settings)
    verdict = f"IF(duplicate_check, {literal(INVALID_REMOVE)}, verdict)"
    audited = flag_row_defects(flag_duplicates(lines), settings).withColumn(
        "verdict", F.expr(verdict)
    )

    columns_by_defect = {
        "unexpected_category": "/".join(settings.category_columns),
        "postal_length": "/".join(settings.postal_code_columns),
    }
    entries = []
    for defect in DEFECTS:
        if defect.name == "invalid_dates":
            entries += [
                (f"`{c}_solution` IS NULL", defect.label, c)
                for c in settings.date_columns
            ]
        else:
            entries.append(
                (
                    defect.flag,
                    defect.label,
                    columns_by_defect.get(defect.name, defect.columns),
                )
            )
    postal_corrections = {
        f"{column}_solution": parsing.padded_postal_code(f"`{column}`")
        for column in settings.postal_code_columns
    }
    derived_columns = postal_corrections | {
        "duplicate_solution": "IF(duplicate_check, 'Remove_Duplicate_Rows', '')",
        "special_duplicate_solution": (
            "IF(special_duplicate_check, 'Remove_Special_Duplicate_Rows', '')"
        ),
        "defect_types": all_matching_labels(
            (condition, label) for condition, label, _ in entries
        ),
        "defect_columns": all_matching_labels(
            (condition, columns) for condition, _, columns in entries
        ),
    }
    return audited.drop(*derived_columns).select("*", *named_columns(derived_columns))


def failures_by_column(
    lines: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return failing row and file counts, and the first failing `ingest_ord`, per check and column."""
    checks = build_column_checks(settings)
    if not checks:
        raise ValueError("The settings name no column to check")
    require_columns(
        lines, [*_LINEAGE_COLUMNS, *(c.column for c in checks)], "The column audit"
    )
    per_file_aggs, summary_exprs = {}, []
    for i, check in enumerate(checks):
        per_file_aggs[f"rows_{i}"] = f"count_if({check.fails})"
        per_file_aggs[f"first_{i}"] = f"min(IF({check.fails}, ingest_ord, NULL))"
        summary_exprs.append(f"""struct(
                {literal(check.name)} AS check_name,
                {literal(check.column)} AS column_name,
                coalesce(sum(rows_{i}), 0) AS failing_rows,
                count(first_{i}) AS failing_files,
                min(first_{i}) AS first_ingest_ord)""")
    return (
        _with_parsed_columns(lines, settings.negative_columns, settings.date_columns)
        .groupBy("source_file")
        .agg(*named_columns(per_file_aggs))
        .agg(*named_columns(checks=f"array({', '.join(summary_exprs)})"))
        .selectExpr("inline(checks)")
    )
