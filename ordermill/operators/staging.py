"""Deduplication, validation and classification of typed order lines for a staging load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import money_sum_or_zero
from ordermill.functions.sql import any_of, first_matching_label, literal, named_columns
from ordermill.operators.cleaning import classify_lines
from ordermill.operators.keys import (
    top_n_per_key,
    nulls_last,
    prevent_broadcast,
    union_all,
    with_line_key,
)
from ordermill.operators.outcomes import (
    IS_INSERTED,
    Constraint,
    all_violations_sql,
    count_outcomes,
    not_null,
)
from ordermill.rules import DUPLICATE_DROP_REASON
from ordermill.schema import (
    LINE_KEY,
    MEASURE_COLUMNS,
    ORDER_COLUMNS,
    ORDER_TYPES,
    STAGING,
    TEXT_LIMITS,
    require_columns,
)
from ordermill.storage import materialize

SOURCE_NAME = "clean_dataset"


def staging_cast_sql(column: str) -> str:
    """Return SQL that casts `column` to its staging type (HALF_UP rounding, null on overflow)."""
    return f"try_cast({column} AS {ORDER_TYPES[column]})"


STAGING_CONSTRAINTS = (
    not_null("row_id"),
    *(
        Constraint("too_long", c, f"length({c}) > {limit}")
        for c, limit in TEXT_LIMITS.items()
    ),
    *(
        Constraint(
            "out_of_range", c, f"{c} IS NOT NULL AND {staging_cast_sql(c)} IS NULL"
        )
        for c in MEASURE_COLUMNS
    ),
)


def deduplicate_by_line_key(df: DataFrame) -> DataFrame:
    """Keep one row per line key, preferring the highest sales, then the lowest row_id.

    The remaining columns break ties in order, so the result doesn't depend on physical row order.
    """
    available = set(df.columns)
    excluded = {*LINE_KEY, "sales"}
    tiebreakers = [c for c in STAGING.columns if c in available and c not in excluded]
    return top_n_per_key(
        with_line_key(df), ["line_key"], nulls_last("sales DESC", *tiebreakers)
    )


def deduplicate_batch(batch: DataFrame) -> DataFrame:
    """Select the order columns of a batch and deduplicate by line key."""
    require_columns(batch, ORDER_COLUMNS, "A staging load")
    return deduplicate_by_line_key(batch.select(*ORDER_COLUMNS))


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Add `reject_reason`: the staging constraints that a typed row violates, or null if valid."""
    require_columns(df, ORDER_COLUMNS, "A staging load")
    labelled = df.select(
        "*", *named_columns(reject_reason=all_violations_sql(STAGING_CONSTRAINTS))
    )
    return labelled.withColumn("reject_reason", F.expr("nullif(reject_reason, '')"))


def _flag_staged(df: DataFrame, staged: DataFrame) -> DataFrame:
    keys = (
        with_line_key(staged)
        .select("line_key")
        .distinct()
        .selectExpr("*", "true AS is_staged")
    )
    return with_line_key(df).join(prevent_broadcast(keys), "line_key", "left")


def _with_outcome(df: DataFrame) -> DataFrame:
    outcome = first_matching_label(
        [("is_staged", "skipped"), ("reject_reason IS NOT NULL", "rejected")],
        otherwise="inserted",
    )
    return df.select("*", *named_columns(outcome=outcome)).drop("line_key", "is_staged")


def classify_batch(batch: DataFrame, staged: DataFrame) -> DataFrame:
    """Deduplicate a batch and label each row 'skipped' (already staged), 'rejected' or 'inserted'.

    The keys of `staged` are shuffled, so filter it to the batch's orders first where possible.
    """
    return _with_outcome(
        with_reject_reason(_flag_staged(deduplicate_batch(batch), staged))
    )


def find_skipped_or_rejected_lines(
    validated: DataFrame, staged: DataFrame
) -> DataFrame:
    """Materialize and return the outcomes of the 'skipped' and 'rejected' lines.

    `validated` holds cleaned lines passed through `with_reject_reason`. They are already unique per
    key, so only keys are shuffled here. With `batch_seq`, they are unique per batch and key, and the
    outcomes match loading the batches in ascending order: the first batch with a valid row inserts
    the key, and later ones skip it. Each window partition therefore has at most one row per batch.
    """
    flagged = _flag_staged(validated, staged)
    if "batch_seq" in validated.columns:
        first_valid_seq = "min(IF(reject_reason IS NULL, batch_seq, NULL)) OVER (PARTITION BY line_key)"
        flagged = flagged.withColumn(
            "is_staged", F.expr(f"is_staged OR batch_seq > {first_valid_seq}")
        )
    outcomes = _with_outcome(flagged).select("ingest_ord", "reject_reason", "outcome")
    return materialize(outcomes.where(f"NOT {IS_INSERTED}"))


def classify_cleaned(cleaned: DataFrame, excluded: DataFrame) -> DataFrame:
    """Add each line's outcome from `excluded` (skipped or rejected), defaulting to 'inserted'."""
    return cleaned.join(excluded, "ingest_ord", "left").fillna({"outcome": "inserted"})


def to_staging_schema(accepted: DataFrame, *extra_cols: str) -> DataFrame:
    """Project and cast accepted lines to the staging schema, followed by `extra_cols`."""
    exprs = {
        column: f"CAST(NULL AS {data_type})"
        for column, data_type in STAGING.types.items()
    }
    exprs |= {column: staging_cast_sql(column) for column in ORDER_COLUMNS}
    exprs["source_file_name"] = literal(SOURCE_NAME)
    return accepted.selectExpr(
        *(f"{sql} AS {column}" for column, sql in exprs.items()), *extra_cols
    )


def compute_load_metrics(
    batch: DataFrame, staged: DataFrame, classified: DataFrame
) -> DataFrame:
    """Return one row of reconciliation counts. `staged` is the staging table before the load."""
    tagged = union_all(
        [
            batch.selectExpr("'input' AS outcome"),
            staged.selectExpr("'existing' AS outcome"),
            classified.select("outcome"),
        ]
    )
    counts = tagged.agg(
        *count_outcomes("input", "existing", "skipped", "rejected", "inserted")
    )
    return counts.selectExpr(
        "input_rows",
        "existing_rows",
        "skipped_rows + rejected_rows + inserted_rows AS after_dedup",
        "skipped_rows",
        "rejected_rows",
        "inserted_rows",
        "existing_rows + inserted_rows AS final_rows",
    )


def compute_backlog_metrics(
    lines: DataFrame, staged: DataFrame, classified: DataFrame
) -> DataFrame:
    """Return each batch's outcome counts, inserted sales and resulting staging row count."""
    tagged = union_all([lines.selectExpr("batch_seq", "'raw' AS outcome"), classified])
    inserted_sales = money_sum_or_zero(
        f"IF({IS_INSERTED}, {staging_cast_sql('sales')}, NULL)"
    )
    per_batch = tagged.groupBy("batch_seq").agg(
        *count_outcomes("raw"),
        *named_columns(cleaned_rows="count_if(outcome != 'raw')"),
        *count_outcomes("skipped", "rejected", "inserted"),
        *named_columns(inserted_sales=inserted_sales),
    )
    # The unpartitioned window is safe here because there is only one row per batch.
    running = per_batch.select(
        "*", *named_columns(added="sum(inserted_rows) OVER (ORDER BY batch_seq)")
    )
    existing_count = staged.selectExpr("count(*)").scalar()
    return running.withColumn("staged_after", existing_count + F.col("added")).drop(
        "added"
    )


def compute_load_funnel(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Count, per source file, the raw lines that would drop out at each step or reach the fact table."""
    is_incomplete = any_of(
        f"{c} IS NULL" for c in (*LINE_KEY, "customer_id", "order_date")
    )
    classified = with_line_key(classify_lines(lines, "source_file"))
    # Dropped lines don't need to match staging, so salt their join key to avoid skew from duplicates.
    salted_key = "struct(string(ingest_ord) AS order_id, product_id)"
    classified = classified.withColumns(
        {
            "incomplete": F.expr(is_incomplete),
            "line_key": F.expr(f"IF(drop_reason IS NULL, line_key, {salted_key})"),
        }
    )
    steps = [
        (f"drop_reason != {literal(DUPLICATE_DROP_REASON)}", "dropped_logic"),
        ("drop_reason IS NOT NULL", "dropped_duplicate"),
        ("is_staged", "already_staged"),
        ("reject_reason IS NOT NULL", "rejected"),
        ("incomplete", "staged_only"),
        ("true", "reaches_fact"),
    ]
    fact_sales = f"IF(outcome = 'reaches_fact', {staging_cast_sql('sales')}, NULL)"
    return (
        _flag_staged(with_reject_reason(classified), staged)
        .select("*", *named_columns(outcome=first_matching_label(steps)))
        .groupBy("source_file")
        .agg(
            *named_columns(raw_rows="count(*)"),
            *count_outcomes(*(step for _, step in steps), suffix=""),
            *named_columns(fact_sales=money_sum_or_zero(fact_sales)),
        )
    )
