"""Compute KPIs for any grain or slice, trends over time and delivery rankings."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import (
    ADDITIVE_COLUMNS,
    FACT_COUNTERS,
    ORDER_MONTH,
    measure_columns,
    money_sum_or_zero,
    month_label,
    ratio,
)
from ordermill.functions.sql import grouping_label, named_columns
from ordermill.operators.keys import union_all
from ordermill.operators.marts import (
    aggregate_by_product_state,
    compute_subtotals,
    with_state_and_month,
)
from ordermill.operators.ranking import with_dense_ranks
from ordermill.schema import CUSTOMER, DIMENSIONS, FACTS
from ordermill.storage import checkpoint
from ordermill.warehouse import MONTH_KEY, Star

# Maps each KPI reporting grain to its grouping column.
GRAINS = {
    "month": "month",
    "state": "state",
    "product": "product_id",
    "customer": "customer_id",
    "segment": "segment",
}

_KPIS = (
    "total_sales",
    "total_quantity",
    "total_profit",
    "profit_margin",
    "avg_delivery_days",
)


def _kpi_columns() -> list[Column]:
    return [
        *measure_columns(_KPIS),
        *named_columns(distinct_customers="count(DISTINCT customer_id)"),
    ]


def _with_customer(rows: DataFrame, star: Star) -> DataFrame:
    customers = star.customers.select("customer_sk", "customer_id", "segment")
    return rows.join(customers, "customer_sk", "left")


def _customer_month_subtotals(star: Star) -> DataFrame:
    """Pre-aggregate facts by customer, state and month to limit skew from catch-all accounts."""
    geography = star.places.selectExpr("geography_sk", "state", "true AS has_place")
    facts = star.facts.select("*", *named_columns(FACT_COUNTERS, month=ORDER_MONTH))
    facts_with_state = facts.join(geography, "geography_sk", "left")
    subtotals = compute_subtotals(
        facts_with_state, "customer_sk", "state", "has_place", "month"
    )
    return _with_customer(subtotals, star).withColumn(
        "month", F.expr(month_label("month"))
    )


def kpis_by_grain(star: Star) -> DataFrame:
    """Compute the KPIs for each value of each grain.

    A fact is included in a grain only if its key matches a row in that grain's dimension. Matched
    rows with a null state or segment form their own group.
    """
    unpivot_sql = """stack(4,
        'month', month, true,
        'state', state, has_place,
        'customer', customer_id, customer_id IS NOT NULL,
        'segment', segment, customer_id IS NOT NULL) AS (grain, grain_value, is_matched)"""
    purchases = compute_subtotals(
        star.facts.select("*", *named_columns(FACT_COUNTERS)),
        "product_sk",
        "customer_sk",
    )
    by_product = _with_customer(purchases, star).join(star.products, "product_sk")
    grain_subtotals = [
        _customer_month_subtotals(star)
        .selectExpr("*", unpivot_sql)
        .where("is_matched"),
        by_product.selectExpr("*", "'product' AS grain", "product_id AS grain_value"),
    ]
    return (
        union_all(grain_subtotals).groupBy("grain", "grain_value").agg(*_kpi_columns())
    )


def kpi_cube(star: Star) -> DataFrame:
    """Compute the KPIs for every combination of month, state and segment, with all subtotals."""
    cube_columns = ("month", "state", "segment")
    return (
        _customer_month_subtotals(star)
        .cube(*cube_columns)
        .agg(
            *named_columns(grouped_by=grouping_label(*cube_columns)),
            *measure_columns(["line_count"]),
            *_kpi_columns(),
        )
        .select("grouped_by", *cube_columns, "line_count", *_KPIS, "distinct_customers")
    )


def kpis_for_slice(
    star: Star,
    grain: Sequence[str],
    first_day: date | None = None,
    last_day: date | None = None,
    where: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Compute the KPIs for a date range and slice, grouped by the columns in `grain`.

    `grain` and `where` accept `GRAINS` keys or any fact or dimension column. A fact must match a
    row in each dimension they reference. Only months in the date range are read, and facts are
    pre-aggregated by key before the dimension joins to avoid skew from catch-all accounts.
    """
    group_columns = [GRAINS.get(name, name) for name in grain]
    filters = {GRAINS.get(name, name): value for name, value in (where or {}).items()}
    requested_columns = {*group_columns, *filters}
    dim_columns = {d: {*d.identity, *d.attributes} for d in DIMENSIONS}
    fact_columns = requested_columns & {"month", *FACTS.columns}
    if unknown := requested_columns.difference(fact_columns, *dim_columns.values()):
        raise ValueError(
            f"Unknown grain or slice columns: {', '.join(sorted(unknown))}"
        )

    bounds = {op: day for op, day in ((">=", first_day), ("<=", last_day)) if day}
    month_filters = (
        f"{MONTH_KEY} {op} {day.year * 100 + day.month}" for op, day in bounds.items()
    )
    facts = star.facts_in(" AND ".join(month_filters) or "true")
    for op, day in bounds.items():
        facts = facts.where(f"order_date {op} DATE'{day}'")
    dims_to_join = [
        d for d in DIMENSIONS if requested_columns & dim_columns[d] or d == CUSTOMER
    ]
    facts = facts.select(
        "*", *named_columns(FACT_COUNTERS, month=month_label("order_date"))
    )
    if fact_columns.isdisjoint(ADDITIVE_COLUMNS):
        facts = compute_subtotals(
            facts, *sorted(fact_columns | {d.surrogate_key for d in dims_to_join})
        )
    for dimension in dims_to_join:
        key = dimension.surrogate_key
        how = "inner" if requested_columns & dim_columns[dimension] else "left"
        facts = facts.join(
            star.members(dimension).select(key, *dim_columns[dimension]), key, how
        )
    for column, value in filters.items():
        facts = facts.where(F.col(column).eqNullSafe(value))
    return facts.groupBy(*group_columns).agg(
        *measure_columns(["line_count"]), *_kpi_columns()
    )


def delivery_ranks(
    facts: DataFrame, products: DataFrame, geography: DataFrame
) -> DataFrame:
    """Rank products within each state by mean delivery time, both ascending and descending.

    The mean is a single division of two exact integers, so equal ratios always tie.
    """
    shipped = facts.where("ship_date IS NOT NULL")
    averages = aggregate_by_product_state(shipped, products, geography).select(
        "state",
        "product_id",
        "product_name",
        "shipped_lines",
        *named_columns(avg_delivery_days=ratio("days", "shipped_lines")),
    )
    return with_dense_ranks(
        averages, "state", "avg_delivery_days", "rank_fastest", "rank_slowest"
    )


def monthly_state_sales(facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Return `total_sales` per state and `order_month` in the facts' range, zero-filling gaps.

    The result has one row per state and calendar month, regardless of the number of facts.
    """
    monthly_sales = with_state_and_month(facts, geography).groupBy(
        "state", "order_month"
    )
    monthly_sales = checkpoint(monthly_sales.agg(*named_columns(sales="sum(sales)")))
    calendar = monthly_sales.selectExpr(
        "sequence(min(order_month), max(order_month), INTERVAL 1 MONTH)"
    )
    states = monthly_sales.select("state").distinct()
    grid = states.select("state", F.explode(calendar.scalar()).alias("order_month"))
    grouped = union_all([monthly_sales, grid]).groupBy("state", "order_month")
    return grouped.agg(*named_columns(total_sales=money_sum_or_zero("sales")))


def sales_trend(facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Return monthly sales per state with prior-month, year-ago and year-to-date sales."""
    state_window = "OVER (PARTITION BY state ORDER BY order_month)"
    ytd_window = "OVER (PARTITION BY state, year(order_month) ORDER BY order_month)"
    year_ago_sql = f"lag(total_sales, 12) {state_window}"
    return monthly_state_sales(facts, geography).select(
        "state",
        *named_columns(
            month=month_label("order_month"),
            total_sales="total_sales",
            previous_month_sales=f"lag(total_sales) {state_window}",
            year_ago_sales=year_ago_sql,
            year_ratio=ratio("total_sales", year_ago_sql),
            year_to_date_sales=f"sum(total_sales) {ytd_window}",
        ),
    )
