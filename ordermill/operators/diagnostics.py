"""Diagnostics for specific defects in raw lines: duplicates, dates, postal codes and categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import parsing
from ordermill.functions.sql import (
    first_matching_label,
    is_one_of,
    literal,
    named_columns,
)
from ordermill.operators.readings import (
    SIGNED_COLUMNS,
    sign_violation_sql,
    cast_columns,
)
from ordermill.operators.repeats import find_duplicate_candidates
from ordermill.operators.skew import with_group_aggregates
from ordermill.rules import POSTAL_CODE_LENGTH, VALID_CATEGORIES
from ordermill.schema import DATE_COLUMNS, LINE_KEY
from ordermill.storage import materialize


def duplicate_groups(lines: DataFrame) -> DataFrame:
    """Summarize each duplicate key, with the row the audit accepts and the row cleaning keeps."""
    candidates = cast_columns(find_duplicate_candidates(lines), SIGNED_COLUMNS)
    best_row_sql = (
        "min(struct(sales IS NULL, -sales, ingest_ord)) FILTER (WHERE is_sound)"
    )
    return (
        candidates.select(
            "*",
            *named_columns(
                is_sound=f"{sign_violation_sql(candidates.columns)} IS NULL"
            ),
        )
        .groupBy(*LINE_KEY)
        .agg(
            *named_columns(
                copies="count(*)",
                file_count="count(DISTINCT source_file)",
                distinct_sales="count(DISTINCT sales) + max(IF(sales IS NULL, 1, 0))",
                min_sales="min(sales)",
                max_sales="max(sales)",
                first_ingest_ord="min(ingest_ord)",
                kept_ingest_ord=f"({best_row_sql}).ingest_ord",
            )
        )
        .where("copies > 1")
    )


def duplicate_overlap(lines: DataFrame) -> DataFrame:
    """Count duplicates by the file where a key first appeared and the file that repeats it."""
    candidates = cast_columns(find_duplicate_candidates(lines), ["sales"])
    candidates = materialize(
        candidates.select(*LINE_KEY, "ingest_ord", "source_file", "sales")
    )
    first_row_aggs = {
        "first_ord": "min(ingest_ord)",
        "first_file": "min_by(source_file, ingest_ord)",
        "first_sales": "min_by(sales, ingest_ord)",
    }
    return (
        with_group_aggregates(
            candidates, LINE_KEY, first_row_aggs, spread_by=["ingest_ord"]
        )
        .where("ingest_ord > first_ord")
        .groupBy("first_file", *named_columns(repeat_file="source_file"))
        .agg(
            *named_columns(
                repeated_rows="count(*)",
                repeated_keys=f"count(DISTINCT struct({', '.join(LINE_KEY)}))",
                changed_sales_rows="count_if(NOT (sales <=> first_sales))",
            )
        )
    )


def date_repairs(lines: DataFrame) -> DataFrame:
    """Return each date that fails strict parsing, with any matching format and parsed value."""
    stack_args = ", ".join(f"{literal(column)}, {column}" for column in DATE_COLUMNS)
    parsed_columns = {fmt: f"reading_{i}" for i, fmt in enumerate(parsing.DATE_FORMATS)}
    return (
        lines.selectExpr(
            "ingest_ord",
            f"stack({len(DATE_COLUMNS)}, {stack_args}) AS (column_name, raw_text)",
        )
        .where(f"raw_text IS NOT NULL AND {parsing.strict_date('raw_text')} IS NULL")
        .select(
            "*",
            *named_columns(
                {
                    c: parsing.parse_date("trim(raw_text)", fmt)
                    for fmt, c in parsed_columns.items()
                }
            ),
        )
        .select(
            "ingest_ord",
            "column_name",
            "raw_text",
            *named_columns(
                matched_format=first_matching_label(
                    (f"{c} IS NOT NULL", fmt) for fmt, c in parsed_columns.items()
                ),
                repaired_date=f"coalesce({', '.join(parsed_columns.values())})",
            ),
        )
    )


def with_repaired_dates(lines: DataFrame) -> DataFrame:
    """Return the raw lines with every date `date_repairs` can recover reformatted as dd-MM-yyyy."""

    def build_repair_sql(column: str) -> str:
        parse_attempts = ", ".join(
            parsing.parse_date("text", fmt) for fmt in parsing.DATE_FORMATS
        )
        parsed_sql = (
            f"transform(array(trim({column})), text -> coalesce({parse_attempts}))[0]"
        )
        formatted_sql = f"coalesce({parsing.format_date(parsed_sql)}, {column})"
        return f"IF({parsing.strict_date(column)} IS NULL, {formatted_sql}, {column})"

    return lines.withColumns(
        {column: F.expr(build_repair_sql(column)) for column in DATE_COLUMNS}
    )


def postal_code_repairs(lines: DataFrame, geography: DataFrame) -> DataFrame:
    """Return each invalid postal code with its padded form and geography lookup status."""
    invalid_codes = (
        lines.where(parsing.has_wrong_postal_length("postal_code"))
        .groupBy("city", "postal_code")
        .agg(
            *named_columns(
                fixed_code=parsing.padded_postal_code("postal_code"),
                row_count="count(*)",
            )
        )
    )
    known_codes = geography.selectExpr(
        "city", "postal_code AS fixed_code", "true AS is_known"
    ).distinct()
    status_sql = first_matching_label(
        [
            ("postal_code IS NULL", "missing"),
            (f"length(postal_code) > {POSTAL_CODE_LENGTH}", "too_long"),
            ("is_known", "confirmed"),
        ],
        otherwise="unconfirmed",
    )
    return invalid_codes.join(known_codes, ["city", "fixed_code"], "left").select(
        "city",
        "postal_code",
        "fixed_code",
        *named_columns(status=status_sql),
        "row_count",
    )


def unexpected_categories(
    lines: DataFrame, valid_categories: tuple[str, ...] = VALID_CATEGORIES
) -> DataFrame:
    """Return each category not in `valid_categories`, with its row, product and file counts."""
    return (
        lines.where(f"NOT {is_one_of('category', valid_categories)}")
        .groupBy("category")
        .agg(
            *named_columns(
                row_count="count(*)",
                product_count="count(DISTINCT product_id)",
                file_count="count(DISTINCT source_file)",
                first_ingest_ord="min(ingest_ord)",
                solution="'Check with Customer'",
            )
        )
    )
