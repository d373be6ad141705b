"""Delivery time estimation from ship mode, geography and order weekday.

The estimate is the median of the most specific group that has enough past deliveries. The median
minimises absolute error and is robust to outliers, such as deliveries that took months.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import DELIVERY_DAYS
from ordermill.functions.sql import (
    first_matching_label,
    grouping_label,
    literal,
    named_columns,
)
from ordermill.models import HOLDOUT_START_DATE
from ordermill.operators.keys import join_null_safe
from ordermill.operators.ranking import histogram_quantiles

MIN_DELIVERIES = 30

_FEATURES = ("ship_mode", "weekday", "region", "state")

# Ordered from most to least specific. The final fallback is the global median.
_BACKOFF_LEVELS = [_FEATURES[:size] for size in range(len(_FEATURES), 0, -1)]


def with_features(
    facts: DataFrame, dim_geography: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Add the model features, `actual_days`, and the split in `role`: 'unknown', 'train' or 'test'."""
    split_expr = first_matching_label(
        [
            (f"({DELIVERY_DAYS} >= 0) IS NOT TRUE", "unknown"),
            (f"order_date < DATE'{holdout_start}'", "train"),
        ],
        otherwise="test",
    )
    with_geography = facts.join(
        dim_geography.select("geography_sk", "region", "state"), "geography_sk", "left"
    )
    derived_columns = named_columns(
        weekday="weekday(order_date)", actual_days=DELIVERY_DAYS, role=split_expr
    )
    return with_geography.select("*", *derived_columns)


def learn(facts: DataFrame) -> DataFrame:
    """Compute median delivery days on the 'train' split for each sufficiently large group, by `level`."""
    grouping_sets = [[*level, "actual_days"] for level in (*_BACKOFF_LEVELS, ())]
    histogram = (
        facts.where("role = 'train'")
        .groupBy(*_FEATURES, "actual_days")
        .agg(*named_columns(lines="count(*)"))
        .groupingSets(grouping_sets, *_FEATURES, "actual_days")
        .agg(*named_columns(level=grouping_label(*_FEATURES), line_count="sum(lines)"))
    )
    medians = histogram_quantiles(
        histogram, ["level", *_FEATURES], "actual_days", {"days": 0.5}
    )
    return medians.where(f"line_count >= {MIN_DELIVERIES} OR level = 'all'")


def estimate(facts: DataFrame, model: DataFrame) -> DataFrame:
    """Add `estimated_days`, and the global median as `baseline_days`."""
    median_columns = [f"days_by_{level[-1]}" for level in _BACKOFF_LEVELS]
    for level, median_column in zip(_BACKOFF_LEVELS, median_columns, strict=True):
        medians = model.where(f"level = {literal(','.join(level))}")
        medians = medians.selectExpr(*level, f"days AS {median_column}")
        facts = join_null_safe(facts, medians, level, "left")
    global_median = model.where("level = 'all'").selectExpr("double(days)").scalar()
    return (
        facts.withColumn("baseline_days", global_median)
        .withColumn("estimated_days", F.coalesce(*median_columns, "baseline_days"))
        .drop(*median_columns)
    )


def evaluate(estimates: DataFrame) -> DataFrame:
    """Return one row with the 'test' mean absolute error of the model and of the global-median baseline."""
    return estimates.where("role = 'test'").agg(
        *named_columns(
            test_rows="count(*)",
            test_error_days="avg(abs(estimated_days - actual_days))",
            baseline_error_days="avg(abs(baseline_days - actual_days))",
        )
    )
