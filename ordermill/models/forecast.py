"""Monthly sales forecasting by state.

A single state's series is too noisy to estimate seasonality. Seasonality and growth are therefore
fitted on all states combined, then used to scale each state's trailing twelve-month mean.
"""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame

from ordermill.functions.measures import month_label
from ordermill.functions.sql import literal, named_columns

HORIZON_MONTHS = 3

# The year-over-year growth factor is clamped to this range.
_GROWTH_LIMITS = (0.5, 2.0)


def compute_seasonal_factors(history: Sequence[float]) -> list[float]:
    """Return the expected multiple of last year's mean for each of the twelve months after `history`.

    Years are counted back from the end of the history. With less than a full year, every factor is 1.
    """
    years = [history[end - 12 : end] for end in range(len(history), 11, -12)]
    years = [year for year in years if sum(year) > 0]
    if not years:
        return [1.0] * 12
    latest_total = sum(years[0])
    earliest_total = sum(years[-1])
    yearly_trend = (latest_total - earliest_total) / max(len(years) - 1, 1)
    growth = min(
        max(1 + yearly_trend / latest_total, _GROWTH_LIMITS[0]), _GROWTH_LIMITS[1]
    )
    return [
        growth * fmean(year[month] / fmean(year) for year in years)
        for month in range(12)
    ]


def forecast(series: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Return, per state, a 'backtest' on the latest months (held out) and a 'forecast' for the next ones.

    `series` is a materialized `monthly_state_sales`. Only monthly totals are collected to the driver.
    """
    sales_expr = "greatest(double(total_sales), 0)"
    monthly_totals = sorted(
        series.groupBy("order_month")
        .agg(*named_columns(sales=f"sum({sales_expr})"))
        .collect()
    )
    history = [row.sales for row in monthly_totals]
    last_month = (
        f"DATE'{monthly_totals[-1].order_month}'"
        if monthly_totals
        else "CAST(NULL AS DATE)"
    )

    row_exprs = []
    for role, holdout_months in (("backtest", horizon), ("forecast", 0)):
        factors = compute_seasonal_factors(
            history[: max(len(history) - holdout_months, 0)]
        )
        in_trailing_year = f"age BETWEEN {holdout_months} AND {holdout_months + 11}"
        trailing_mean = (
            f"coalesce(avg({sales_expr}) FILTER (WHERE {in_trailing_year}), 0)"
        )
        for step in range(horizon):
            months_ago = holdout_months - step - 1
            row_exprs.append(f"""struct(
                    {month_label(f"add_months({last_month}, {-months_ago})")} AS month,
                    {literal(role)} AS role,
                    max(total_sales) FILTER (WHERE age = {months_ago}) AS actual_sales,
                    {trailing_mean} * {factors[step % 12]}D AS predicted_sales,
                    {trailing_mean} AS baseline_sales)""")
    return (
        series.selectExpr("*", f"int(months_between({last_month}, order_month)) AS age")
        .groupBy("state")
        .agg(*named_columns(months=f"array({', '.join(row_exprs)})"))
        .selectExpr("state", "inline(months)")
    )


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute backtest error of the model and of the state-mean baseline."""
    return forecasts.where("role = 'backtest'").agg(
        *named_columns(
            backtest_sales="sum(actual_sales)",
            backtest_error="sum(abs(predicted_sales - actual_sales))",
            baseline_error="sum(abs(baseline_sales - actual_sales))",
        )
    )
