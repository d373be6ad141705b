"""Build sales facts from staged lines, backfill late-arriving keys and apply corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import DELIVERY_DAYS
from ordermill.functions.sql import first_matching_label, named_columns
from ordermill.operators.dimensions import with_surrogate_key
from ordermill.operators.keys import prefilter_by_keys, prevent_broadcast, with_line_key
from ordermill.operators.outcomes import first_violation_sql, not_null
from ordermill.operators.skew import join_lookup
from ordermill.operators.staging import deduplicate_by_line_key
from ordermill.schema import (
    CUSTOMER,
    DATE_COLUMNS,
    FACT_KEY,
    FACTS,
    GEOGRAPHY,
    MEASURE_COLUMNS,
    PRODUCT,
    Dimension,
)
from ordermill.storage import materialize
from ordermill.warehouse import Star

_HAS_NULL_SURROGATE_KEY = "customer_sk IS NULL OR geography_sk IS NULL"
_CORRECTABLE_COLUMNS = (*DATE_COLUMNS, *MEASURE_COLUMNS)


def _filter_complete_lines(staged: DataFrame) -> DataFrame:
    is_complete = (
        "customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL"
    )
    return with_line_key(staged.where(is_complete))


def _select_line_per_key(staged: DataFrame, keys: DataFrame) -> DataFrame:
    """Join the materialized line `keys` to the staged row that becomes the fact for each key.

    Rows are deduplicated before the exact join, so duplicates of a hot key cannot skew it.
    """
    candidates = prefilter_by_keys(_filter_complete_lines(staged), keys, ["line_key"])
    return deduplicate_by_line_key(candidates).join(keys, "line_key")


def _with_business_key(facts: DataFrame, products: DataFrame) -> DataFrame:
    product_ids = products.select("product_sk", "product_id")
    return with_line_key(
        join_lookup(facts, product_ids, ["product_sk"], ["order_id"], "inner")
    )


def _with_surrogate_keys(
    lines: DataFrame, star: Star, *dimensions: Dimension
) -> DataFrame:
    enriched = lines
    for dimension in dimensions:
        enriched = with_surrogate_key(
            enriched, dimension, star.members(dimension), keys_from=lines
        )
    return enriched


def find_unloaded_lines(staged: DataFrame, star: Star) -> DataFrame:
    """Return one row per complete line in all of staging that is missing from the fact table.

    Most staged lines are already loaded, so the anti join uses only their keys. Full rows are then
    fetched and deduplicated for the few keys that remain.
    """
    loaded_keys = _with_business_key(star.facts, star.products).select("line_key")
    staged_keys = _filter_complete_lines(staged).select("line_key").distinct()
    unloaded_keys = materialize(
        staged_keys.join(prevent_broadcast(loaded_keys), "line_key", "left_anti")
    )
    return _select_line_per_key(staged, unloaded_keys)


def find_unloaded_new_lines(
    new_lines: DataFrame, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the complete, newly staged lines that are missing from the fact table.

    `facts` must cover at least the orders in `new_lines`. The already loaded keys are the small
    side of the anti join: there are none unless an earlier attempt was interrupted.
    """
    lines = _filter_complete_lines(new_lines)
    loaded_keys = _with_business_key(facts, products).select("line_key")
    matched_keys = lines.select("line_key").join(
        prevent_broadcast(loaded_keys), "line_key", "left_semi"
    )
    return lines.join(materialize(matched_keys), "line_key", "left_anti")


def classify_facts(lines: DataFrame, star: Star) -> DataFrame:
    """Add surrogate keys, delivery days and an 'inserted'/'rejected' outcome to unloaded lines."""
    enriched = _with_surrogate_keys(lines, star, PRODUCT, CUSTOMER, GEOGRAPHY)
    violation_sql = first_violation_sql(map(not_null, FACT_KEY))
    outcome_sql = "IF(reject_reason IS NULL, 'inserted', 'rejected')"
    return enriched.select(
        "*", *named_columns(delivery_days=DELIVERY_DAYS, reject_reason=violation_sql)
    ).select(
        *FACTS.columns,
        "row_id",
        "product_id",
        "reject_reason",
        *named_columns(outcome=outcome_sql),
    )


def find_key_repairs(staged: DataFrame, star: Star) -> DataFrame:
    """Find facts whose null customer or geography key can be backfilled, returning both keys."""
    null_key_facts = _with_business_key(
        star.facts.where(_HAS_NULL_SURROGATE_KEY), star.products
    ).selectExpr(
        "line_key",
        "product_sk",
        "customer_sk AS old_customer",
        "geography_sk AS old_geography",
    )
    lines = _select_line_per_key(staged, materialize(null_key_facts))
    customer_resolved = "old_customer IS NULL AND customer_sk IS NOT NULL"
    geography_resolved = "old_geography IS NULL AND geography_sk IS NOT NULL"
    repair_type_sql = first_matching_label(
        [
            (f"{customer_resolved} AND {geography_resolved}", "both"),
            (customer_resolved, "customer"),
            (geography_resolved, "geography"),
        ]
    )
    return (
        _with_surrogate_keys(lines, star, CUSTOMER, GEOGRAPHY)
        .select(
            *FACT_KEY,
            *named_columns(
                customer_sk="coalesce(old_customer, customer_sk)",
                geography_sk="coalesce(old_geography, geography_sk)",
                repaired=repair_type_sql,
            ),
        )
        .where("repaired IS NOT NULL")
    )


def find_facts_to_repair(facts: DataFrame, repairs: DataFrame) -> DataFrame:
    return facts.where(_HAS_NULL_SURROGATE_KEY).join(
        repairs, list(FACT_KEY), "left_semi"
    )


def apply_key_repairs(facts: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return all facts, with null keys backfilled from the output of `find_key_repairs`.

    Facts that already have both keys are not shuffled.
    """
    keys = ("customer_sk", "geography_sk")
    new_keys = repairs.selectExpr(*FACT_KEY, *(f"{key} AS new_{key}" for key in keys))
    repaired = (
        facts.where(_HAS_NULL_SURROGATE_KEY)
        .join(new_keys, list(FACT_KEY), "left")
        .withColumns({key: F.coalesce(key, f"new_{key}") for key in keys})
    )
    return facts.where(f"NOT ({_HAS_NULL_SURROGATE_KEY})").unionByName(
        repaired.select(*facts.columns)
    )


def find_restatements(staged: DataFrame, star: Star) -> DataFrame:
    """Return new values for facts whose dates or measures differ from their complete staged line.

    `staged` must have one row per key, so there is no key skew. Only the keys and compared values
    are shuffled.
    """
    values_sql = f"struct({', '.join(_CORRECTABLE_COLUMNS)})"
    lines = _filter_complete_lines(staged).selectExpr(
        "line_key", f"{values_sql} AS corrected"
    )
    loaded = _with_business_key(star.facts, star.products)
    joined = loaded.selectExpr("line_key", *FACT_KEY, f"{values_sql} AS previous").join(
        prevent_broadcast(lines), "line_key"
    )
    changed = joined.where("corrected != previous").select(
        *FACT_KEY, "corrected.*", "previous"
    )
    return changed.select(
        *FACT_KEY,
        *DATE_COLUMNS,
        *named_columns(delivery_days=DELIVERY_DAYS),
        *MEASURE_COLUMNS,
        *named_columns(
            previous_order_date="previous.order_date", previous_sales="previous.sales"
        ),
    )


def apply_restatements(facts: DataFrame, restatements: DataFrame) -> DataFrame:
    """Return all facts, updated with the values from `find_restatements`, including nulls."""
    columns = (*_CORRECTABLE_COLUMNS, "delivery_days")
    corrected = restatements.selectExpr(
        *FACT_KEY, f"struct({', '.join(columns)}) AS corrected"
    )
    updates = {c: F.expr(f"IF(corrected IS NULL, {c}, corrected.{c})") for c in columns}
    return (
        facts.join(corrected, list(FACT_KEY), "left")
        .withColumns(updates)
        .select(*facts.columns)
    )
