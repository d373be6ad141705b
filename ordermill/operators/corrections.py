"""Detect and merge corrections: lines resent with different values for an already staged key."""

from pyspark.sql import DataFrame

from ordermill.functions.sql import (
    all_matching_labels,
    first_matching_label,
    named_columns,
)
from ordermill.operators.keys import (
    prefilter_by_keys,
    prevent_broadcast,
    union_all,
    with_line_key,
)
from ordermill.operators.staging import (
    to_staging_schema,
    deduplicate_by_line_key,
    deduplicate_batch,
    staging_cast_sql,
    with_reject_reason,
)
from ordermill.schema import (
    DATE_COLUMNS,
    LINE_KEY,
    MEASURE_COLUMNS,
    ORDER_COLUMNS,
    STAGING,
)


def find_ignored_corrections(batch: DataFrame, staged: DataFrame) -> DataFrame:
    """Return changed lines that a load would skip because their key is already staged."""
    compare_exprs = {column: column for column in (*DATE_COLUMNS, *MEASURE_COLUMNS)}
    compare_exprs |= {"sales": "round(sales, 2)", "profit": "round(profit, 2)"}
    incoming = deduplicate_batch(batch)
    existing = deduplicate_by_line_key(
        prefilter_by_keys(staged, batch, LINE_KEY)
    ).selectExpr(
        "line_key", *(f"{column} AS staged_{column}" for column in compare_exprs)
    )
    changed_sql = all_matching_labels(
        (f"NOT ({sql} <=> staged_{c})", c) for c, sql in compare_exprs.items()
    )
    return (
        incoming.join(prevent_broadcast(existing), "line_key")
        .select(
            "*", *named_columns(changed_columns=changed_sql, incoming_sales="sales")
        )
        .select(*LINE_KEY, "changed_columns", "staged_sales", "incoming_sales")
        .where("changed_columns != ''")
    )


def classify_corrections(batch: DataFrame, staged: DataFrame) -> DataFrame:
    """Deduplicate and classify a batch for an upsert where higher sales replace the staged row.

    The outcome is 'rejected', 'inserted', 'updated' or 'unchanged'. `staged` only needs to contain
    the batch's orders.
    """
    incoming = deduplicate_batch(batch)
    existing = (
        with_line_key(staged)
        .groupBy("line_key")
        .agg(*named_columns(best="max(sales)", is_held="true"))
    )
    outcome_sql = first_matching_label(
        [
            ("reject_reason IS NOT NULL", "rejected"),
            ("is_held IS NULL", "inserted"),
            (
                f"coalesce({staging_cast_sql('sales')} > best, sales IS NOT NULL)",
                "updated",
            ),
        ],
        otherwise="unchanged",
    )
    joined = incoming.join(prevent_broadcast(existing), "line_key", "left")
    return with_reject_reason(joined).select(
        *ORDER_COLUMNS, "reject_reason", *named_columns(outcome=outcome_sql)
    )


def find_duplicate_keys(staged: DataFrame) -> DataFrame:
    return staged.groupBy(*LINE_KEY).count().where("count > 1").drop("count")


def merge_corrections(
    staged: DataFrame, changes: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Upsert `changes` into the staged rows, returning one row per key.

    `duplicates` contains the staged rows whose key occurs more than once. Only those rows are
    sorted for deduplication.
    """
    changed_keys = with_line_key(changes).select("line_key")
    deduplicated = deduplicate_by_line_key(duplicates)
    affected_keys = changed_keys.union(
        with_line_key(duplicates).select("line_key").distinct()
    )
    retained = [
        with_line_key(staged).join(affected_keys, "line_key", "left_anti"),
        deduplicated.join(changed_keys, "line_key", "left_anti"),
    ]
    return union_all([*retained, to_staging_schema(changes)]).select(*STAGING.columns)
