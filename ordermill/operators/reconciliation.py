"""Reconciliation of row counts and sales across staging, the fact table and the marts."""

from pyspark.sql import DataFrame

from ordermill.functions.measures import (
    ORDER_MONTH,
    money_sum,
    money_sum_or_zero,
    month_label,
)
from ordermill.functions.sql import any_of, first_matching_label, literal, named_columns
from ordermill.operators import marts
from ordermill.operators.dimensions import with_surrogate_key
from ordermill.operators.keys import union_all
from ordermill.schema import (
    BEST_CUSTOMERS_MART,
    CUSTOMER,
    DIMENSIONS,
    FACT_KEY,
    GEOGRAPHY,
    LINE_KEY,
    PRODUCT,
    PRODUCTS_MART,
    STATE_MONTH_MART,
    Dimension,
)
from ordermill.storage import materialize
from ordermill.warehouse import Star

_COMPARED_COLUMNS = ("sales", "quantity", "profit")


def reconcile_staging_with_fact(
    staged: DataFrame, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize staged rows by month and load status, including facts that have no staged row.

    Uses a left join and an anti join, because Spark can't split a skewed key in a full outer join.
    """
    lines = with_surrogate_key(staged, PRODUCT, products)
    loaded = facts.select(
        *FACT_KEY,
        *named_columns({f"fact_{c}": c for c in _COMPARED_COLUMNS}, is_loaded="true"),
    )
    status = first_matching_label(
        [
            (
                "order_id IS NULL OR customer_id IS NULL OR product_id IS NULL",
                "missing_key",
            ),
            ("order_date IS NULL", "missing_date"),
            ("product_sk IS NULL", "unknown_product"),
            ("is_loaded IS NULL", "not_loaded"),
            (any_of(f"NOT ({c} <=> fact_{c})" for c in _COMPARED_COLUMNS), "differs"),
        ],
        otherwise="loaded",
    )
    joined = lines.join(loaded, list(FACT_KEY), "left")
    staged_keys = with_surrogate_key(
        staged.select(*LINE_KEY).distinct(), PRODUCT, products
    )
    unmatched_facts = facts.join(staged_keys, list(FACT_KEY), "left_anti")
    return (
        union_all(
            [
                joined.select("order_date", "sales", *named_columns(status=status)),
                unmatched_facts.select(
                    "order_date", "sales", *named_columns(status="'fact_only'")
                ),
            ]
        )
        .groupBy(*named_columns(month=ORDER_MONTH), "status")
        .agg(*named_columns(row_count="count(*)", total_sales=money_sum("sales")))
        .selectExpr(
            f"{month_label('month')} AS month", "status", "row_count", "total_sales"
        )
    )


def _aggregate_coverage(subtotals: DataFrame, is_matched: str) -> DataFrame:
    """Return fact row counts and sales, repeated as `unmatched_*` for keys not in a dimension."""
    return subtotals.selectExpr(
        "fact_rows",
        "sales AS fact_sales",
        f"IF({is_matched}, NULL, fact_rows) AS unmatched_rows",
        f"IF({is_matched}, NULL, sales) AS unmatched_sales",
        f"IF({is_matched}, sales, NULL) AS mart_sales",
    )


def _aggregate_by_dimensions(star: Star, *dimensions: Dimension) -> DataFrame:
    """Aggregate fact rows and sales per key in one scan. `has_<dimension>` flags matched keys."""
    keys = [dimension.surrogate_key for dimension in dimensions]
    subtotals = star.facts.groupBy(*keys).agg(
        *named_columns(fact_rows="count(*)", sales="sum(sales)")
    )
    for key, dimension in zip(keys, dimensions, strict=True):
        dimension_keys = star.members(dimension).selectExpr(
            key, f"true AS has_{dimension.name}"
        )
        subtotals = subtotals.join(dimension_keys, key, "left")
    return materialize(subtotals)


def reconcile_marts_with_fact(star: Star) -> DataFrame:
    """Break down fact sales per mart into included, unmatched and excluded by the rank limit."""
    by_geography_and_product = _aggregate_by_dimensions(star, GEOGRAPHY, PRODUCT)
    by_customer = _aggregate_by_dimensions(star, CUSTOMER)
    top_customers = marts.top_ranked_customers(
        marts.customer_totals(by_customer, star.customers)
    )
    coverage_by_mart = {
        STATE_MONTH_MART: [
            _aggregate_coverage(by_geography_and_product, "has_geography")
        ],
        BEST_CUSTOMERS_MART: [
            _aggregate_coverage(by_customer, "has_customer").withColumnRenamed(
                "mart_sales", "cut_sales"
            ),
            top_customers.selectExpr(
                "total_sales AS mart_sales", "-total_sales AS cut_sales"
            ),
        ],
        PRODUCTS_MART: [
            _aggregate_coverage(
                by_geography_and_product, "has_geography AND has_product"
            )
        ],
    }
    totals = named_columns(
        fact_rows="coalesce(sum(fact_rows), 0)",
        fact_sales=money_sum_or_zero("fact_sales"),
        mart_sales=money_sum_or_zero("mart_sales"),
        unmatched_rows="coalesce(sum(unmatched_rows), 0)",
        unmatched_sales=money_sum_or_zero("unmatched_sales"),
    )
    excluded_sales_columns = {BEST_CUSTOMERS_MART: "cut_sales"}
    return union_all(
        union_all(coverage_dfs).agg(
            *named_columns(mart_name=literal(mart.name)),
            *totals,
            *named_columns(
                cut_sales=money_sum_or_zero(excluded_sales_columns.get(mart, "0"))
            ),
        )
        for mart, coverage_dfs in coverage_by_mart.items()
    )


def find_orphan_keys(star: Star) -> DataFrame:
    """Return the fact table's surrogate keys, including null, that have no dimension row."""
    aggregates = named_columns(
        fact_rows="count(*)",
        total_sales=money_sum("sales"),
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
    )
    orphans = []
    for dimension in DIMENSIONS:
        key = named_columns(surrogate_key=dimension.surrogate_key)
        fact_keys = star.facts.groupBy(*key).agg(*aggregates)
        unmatched = fact_keys.join(
            star.members(dimension).select(*key), "surrogate_key", "left_anti"
        )
        orphans.append(
            unmatched.select(*named_columns(dimension=literal(dimension.name)), "*")
        )
    return union_all(orphans)
