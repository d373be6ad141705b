"""The three data marts and the denormalized extract for reporting tools.

Dimensions under the session's broadcast threshold are broadcast. For larger dimensions, join skew
is handled by pre-aggregating facts per key where possible, and by salting otherwise.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordermill.functions.measures import (
    ADDITIVE_COLUMNS,
    FACT_COUNTERS,
    ORDER_MONTH,
    measure_columns,
    month_label,
)
from ordermill.functions.sql import literal, named_columns
from ordermill.operators.keys import join_null_safe, union_all
from ordermill.operators.ranking import with_dense_ranks
from ordermill.operators.skew import join_lookup
from ordermill.schema import (
    BEST_CUSTOMERS_MART,
    DATE_COLUMNS,
    DIMENSIONS,
    FACT_KEY,
    MEASURE_COLUMNS,
    PRODUCTS_MART,
    Table,
)
from ordermill.warehouse import Star, month_filter_sql, collect_order_months

BEST_CUSTOMER_RANKS = 10
STATE_MONTH_MEASURES = (
    "total_sales",
    "total_quantity",
    "avg_price",
    "avg_delivery_days",
    "total_profit",
    "profit_margin",
)

# Distinct keys are counted on the first of these columns present in a mart.
_COUNTED_KEYS = ("row_id", "customer_id", "product_id", "state")


def with_state_and_month(
    facts: DataFrame, geography: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `state`, `order_month` (first day of the month) and the counter columns to each fact."""
    joined = facts.join(geography.select("geography_sk", "state"), "geography_sk", how)
    return joined.select("*", *named_columns(FACT_COUNTERS, order_month=ORDER_MONTH))


def compute_subtotals(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the additive columns per key. Spark prunes any that are unused downstream."""
    return df.groupBy(*keys).agg(
        *named_columns({c: f"sum({c})" for c in ADDITIVE_COLUMNS})
    )


def summarise_state_months(
    enriched_facts: DataFrame, distinct_customers_sql: str
) -> DataFrame:
    """Aggregate `with_state_and_month` output into the mart, with the given customer count SQL."""
    return (
        enriched_facts.groupBy("state", "order_month")
        .agg(
            *named_columns(month=month_label("order_month")),
            *measure_columns(STATE_MONTH_MEASURES),
            *named_columns(distinct_customers=distinct_customers_sql),
        )
        .drop("order_month")
    )


def sales_by_state_month(facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Aggregate sales, quantity, price, delivery time, profit and customers per state and month."""
    enriched_facts = with_state_and_month(facts, geography)
    return summarise_state_months(enriched_facts, "count(DISTINCT customer_sk)")


def find_affected_state_months(new_facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Return the state-month groups affected by `new_facts`, with the new fact count of each."""
    grouped = with_state_and_month(new_facts, geography).groupBy("state", "order_month")
    return grouped.agg(
        *named_columns(month=month_label("order_month"), new_facts="count(*)")
    )


def recompute_state_months(
    mart: DataFrame, affected_keys: DataFrame, star: Star
) -> DataFrame:
    """Recompute the `mart` rows in `affected_keys` from all their facts, keeping the other rows.

    Distinct customer counts and ratios are non-additive, so the rows can't be updated with deltas.
    """
    months = collect_order_months(affected_keys.selectExpr("order_month AS order_date"))
    enriched_facts = with_state_and_month(
        star.facts_in(month_filter_sql(months)), star.places
    )
    affected_facts = join_null_safe(
        enriched_facts, affected_keys, ["state", "order_month"], "left_semi"
    )
    unchanged = join_null_safe(mart, affected_keys, ["state", "month"], "left_anti")
    return unchanged.unionByName(
        summarise_state_months(affected_facts, "count(DISTINCT customer_sk)")
    )


def customer_totals(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the exact `total_sales` of each customer that has facts."""
    return (
        facts.groupBy("customer_sk")
        .agg(*named_columns(sales="sum(sales)"))
        .join(customers, "customer_sk")
        .groupBy("customer_id", "customer_name", "segment")
        .agg(*named_columns(total_sales="sum(sales)"))
    )


def top_ranked_customers(
    totals: DataFrame, max_rank: int = BEST_CUSTOMER_RANKS
) -> DataFrame:
    """Return each segment's customers up to `max_rank`, including ties. Null totals rank first.

    Spark applies the rank limit in every task before it shuffles by segment.
    """
    rank_sql = (
        "dense_rank() OVER (PARTITION BY segment ORDER BY total_sales DESC NULLS FIRST)"
    )
    return totals.select("*", *named_columns(rank_in_segment=rank_sql)).where(
        f"rank_in_segment <= {max_rank}"
    )


def best_customers(
    facts: DataFrame, customers: DataFrame, max_rank: int = BEST_CUSTOMER_RANKS
) -> DataFrame:
    """Build the mart of each segment's top customers by sales."""
    ranked = top_ranked_customers(customer_totals(facts, customers), max_rank)
    return BEST_CUSTOMERS_MART.conform(ranked)


def aggregate_by_product_state(
    facts: DataFrame, products: DataFrame, geography: DataFrame
) -> DataFrame:
    """Sum the additive fact columns per product and state."""
    subtotals = compute_subtotals(
        with_state_and_month(facts, geography), "product_sk", "state"
    )
    return compute_subtotals(
        subtotals.join(products, "product_sk"), "product_id", "product_name", "state"
    )


def products_by_state(
    facts: DataFrame, products: DataFrame, geography: DataFrame
) -> DataFrame:
    """Build the mart that ranks products by sales within each state, ascending and descending."""
    totals = aggregate_by_product_state(facts, products, geography)
    ranked = with_dense_ranks(totals, "state", "sales", "rank_bottom", "rank_top")
    return PRODUCTS_MART.conform(ranked.withColumnRenamed("sales", "total_sales"))


def top_and_bottom_products(
    facts: DataFrame, products: DataFrame, geography: DataFrame, max_rank: int = 5
) -> DataFrame:
    """Return each state's top and bottom products up to `max_rank`, without ranking the rest."""
    totals = aggregate_by_product_state(facts, products, geography)
    sort_orders = {"top": "DESC NULLS FIRST", "bottom": "ASC NULLS LAST"}
    ranked = union_all(
        totals.selectExpr(
            "*",
            f"{literal(side)} AS side",
            f"dense_rank() OVER (PARTITION BY state ORDER BY sales {sort_order}) AS rank",
        ).where(f"rank <= {max_rank}")
        for side, sort_order in sort_orders.items()
    )
    return ranked.selectExpr(
        "state",
        "side",
        "bigint(rank) AS rank",
        "product_id",
        "product_name",
        "double(sales) AS total_sales",
    )


def count_mart_rows(marts: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each mart's row count and the distinct count of its leading key."""
    counts = []
    for table, df in marts.items():
        key = next(column for column in _COUNTED_KEYS if column in table.columns)
        aggregates = named_columns(
            mart_name=literal(table.name),
            row_count="count(*)",
            key_column=literal(key),
            distinct_keys=f"count(DISTINCT {key})",
        )
        counts.append(df.agg(*aggregates))
    return union_all(counts)


def denormalize_facts(star: Star) -> DataFrame:
    """Join each fact to its customer, product and geography. Unmatched keys yield null columns."""
    customer_columns = ("customer_id", "customer_name", "segment")
    product_columns = ("product_id", "product_name", "category", "sub_category")
    geography_columns = ("country", "region", "state", "city", "postal_code")
    is_matched = (
        "customer_id IS NOT NULL AND product_id IS NOT NULL AND city IS NOT NULL"
    )
    denormalized = facts = star.facts
    for dimension, columns in zip(
        DIMENSIONS, (customer_columns, product_columns, geography_columns), strict=True
    ):
        members = star.members(dimension).select(dimension.surrogate_key, *columns)
        denormalized = join_lookup(
            denormalized, members, [dimension.surrogate_key], FACT_KEY, keys_from=facts
        )
    return denormalized.selectExpr(
        *FACT_KEY,
        f"{month_label('order_date')} AS month",
        *DATE_COLUMNS,
        "delivery_days",
        "ship_mode",
        *customer_columns,
        *product_columns,
        *geography_columns,
        *MEASURE_COLUMNS,
        f"{is_matched} AS fully_matched",
    )
