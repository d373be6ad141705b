"""Validate batches and stored tables against constraints that Parquet doesn't enforce."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.functions.sql import any_of, literal, named_columns
from ordermill.operators.keys import join_null_safe, union_all
from ordermill.operators.outcomes import Constraint, all_violations_sql, not_null
from ordermill.operators.staging import STAGING_CONSTRAINTS, deduplicate_by_line_key
from ordermill.schema import (
    LINE_KEY,
    ORDER_COLUMNS,
    GEOGRAPHY_COLUMNS,
    GEOGRAPHY_KEY,
    UNIQUE_KEYS,
    Table,
    require_columns,
)

_CONSTRAINTS = (
    *map(
        not_null,
        ("order_id", "order_date", "customer_id", "product_id", *GEOGRAPHY_KEY),
    ),
    *STAGING_CONSTRAINTS,
    Constraint("duplicate_key", "/".join(LINE_KEY), "is_surplus"),
    Constraint("key_conflict", "/".join(GEOGRAPHY_KEY), "variants > 1"),
)


def find_violating_rows(batch: DataFrame, geography: DataFrame) -> DataFrame:
    """Return rows that violate a constraint, with `broken_rules` as ';'-separated 'rule:column'.

    A batch has no unique row identifier, so identical rows are reported once with their count in
    `copies`. For a duplicate key, the row that a load would keep is not flagged as a duplicate.
    """
    require_columns(batch, ORDER_COLUMNS, "The constraint audit")
    rows = batch.select(*ORDER_COLUMNS)
    row_counts = (
        union_all(
            [
                rows.selectExpr("*", "1 AS sent", "0 AS chosen"),
                deduplicate_by_line_key(rows).selectExpr(
                    *ORDER_COLUMNS, "0 AS sent", "1 AS chosen"
                ),
            ]
        )
        .groupBy(*ORDER_COLUMNS)
        .agg(*named_columns(sent="sum(sent)", chosen="sum(chosen)"))
        .selectExpr(
            "*", "stack(2, false, chosen, true, sent - chosen) AS (is_surplus, copies)"
        )
        .where("copies > 0")
    )
    conflicts = (
        union_all(df.select(*GEOGRAPHY_COLUMNS) for df in (batch, geography))
        .dropna(subset=GEOGRAPHY_KEY)
        .distinct()
        .groupBy(*GEOGRAPHY_KEY)
        .agg(*named_columns(variants="count(*)"))
        .where("variants > 1")
    )
    return (
        join_null_safe(row_counts, conflicts, GEOGRAPHY_KEY, "left")
        .select(
            *ORDER_COLUMNS,
            "copies",
            *named_columns(broken_rules=all_violations_sql(_CONSTRAINTS)),
        )
        .where("broken_rules != ''")
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count violating rows per rule and column from the output of `find_violating_rows`."""
    return (
        violations.selectExpr("copies", "explode(split(broken_rules, ';')) AS label")
        .groupBy(
            *named_columns(
                rule="split_part(label, ':', 1)",
                column_name="split_part(label, ':', 2)",
            )
        )
        .agg(*named_columns(violating_rows="sum(copies)"))
    )


def check_key_integrity(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Count duplicate keys and null-key rows for each unique key of each table."""

    def check_key(table: Table, key: tuple[str, ...]) -> DataFrame:
        has_null_key = any_of(f"{column} IS NULL" for column in key)
        metrics = named_columns(
            table_name=literal(table.name),
            key_columns=literal("/".join(key)),
            row_count="coalesce(sum(copies), 0)",
            repeated_keys="count_if(copies > 1)",
            surplus_rows="coalesce(sum(copies - 1), 0)",
            null_key_rows=f"coalesce(sum(copies) FILTER (WHERE {has_null_key}), 0)",
        )
        return (
            read_table(table)
            .groupBy(*key)
            .agg(*named_columns(copies="count(*)"))
            .agg(*metrics)
        )

    return union_all(
        check_key(table, key) for table, keys in UNIQUE_KEYS.items() for key in keys
    )
