"""Business measure definitions shared by marts, KPIs and streams.

Monetary amounts are summed as decimals before being cast to double, so totals and ties between
them don't depend on how rows are partitioned.
"""

from collections.abc import Iterable

from pyspark.sql import Column

from ordermill.functions.sql import named_columns

DELIVERY_DAYS = "datediff(ship_date, order_date)"
ORDER_MONTH = "trunc(order_date, 'MM')"


def month_label(date_expr: str) -> str:
    return f"date_format({date_expr}, 'yyyy-MM')"


def ratio(dividend: str, divisor: str) -> str:
    """Divide without rounding; null if either operand is null or the divisor is zero."""
    return f"try_divide(CAST({dividend} AS DOUBLE), CAST({divisor} AS DOUBLE))"


def percent(count: str, total: str, scale: int) -> str:
    """Return `count` as a percentage of `total`, rounded half to even; null if `total` is zero."""
    percentage = f"try_divide(CAST({count} * 100 AS DECIMAL(19, 0)), CAST({total} AS DECIMAL(18, 0)))"
    return f"CAST(bround({percentage}, {scale}) AS DECIMAL({scale + 3}, {scale}))"


def money_sum(amount: str) -> str:
    """Sum amounts exactly, to the cent; null if there are no non-null values."""
    return f"CAST(sum({amount}) AS DECIMAL(38, 2))"


def money_sum_or_zero(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(38, 2))"


# Additive counters derived for each fact row, in addition to its sales, quantity and profit.
FACT_COUNTERS = {
    "lines": "1",
    "shipped_lines": "int(ship_date IS NOT NULL)",
    "days": DELIVERY_DAYS,
}
ADDITIVE_COLUMNS = ("sales", "quantity", "profit", *FACT_COUNTERS)

# Measures use only sums of the additive columns, so they work on both fact rows and subtotals.
MEASURES = {
    "line_count": "coalesce(sum(lines), 0)",
    "total_sales": "CAST(sum(sales) AS DOUBLE)",
    "total_quantity": "sum(quantity)",
    "avg_price": ratio("sum(sales)", "sum(quantity)"),
    "avg_delivery_days": ratio("sum(days)", "sum(shipped_lines)"),
    "total_profit": "CAST(sum(profit) AS DOUBLE)",
    "profit_margin": ratio("sum(profit)", "sum(sales)"),
}


def measure_columns(names: Iterable[str]) -> list[Column]:
    """Return the aggregate columns for the named `MEASURES`."""
    return named_columns({name: MEASURES[name] for name in names})
