"""Fast estimates from bounded-size sketches, for data too large to count exactly on every run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.functions.measures import DELIVERY_DAYS, month_label
from ordermill.functions.sql import grouping_label, literal, named_columns
from ordermill.operators.audit import audit_lines
from ordermill.operators.audit_reports import count_defects, unpivot_defects
from ordermill.operators.marts import with_state_and_month
from ordermill.operators.ranking import histogram_quantiles
from ordermill.rules import DEFAULT_SETTINGS, AuditSettings
from ordermill.schema import LINE_KEY, ORDER_COLUMNS

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

# Sketches are first merged within salt buckets, so that no single task has to merge them all.
_MERGE_SALT_EXPR = "spark_partition_id() % 256 AS lane"


def _distinct_estimate_sql(sketch_col: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_col}))"


def build_customer_sketches(facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Return the fact count and a mergeable HLL sketch of customers per state and month."""
    return (
        with_state_and_month(facts, geography)
        .groupBy("state", "order_month")
        .agg(
            *named_columns(
                month=month_label("order_month"),
                line_count="count(*)",
                customers=f"hll_sketch_agg(customer_sk, {_HLL_BITS})",
            )
        )
        .drop("order_month")
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a state-month cube of `build_customer_sketches` output."""
    aggregates = named_columns(
        grouped_by=grouping_label("state", "month"),
        line_count="sum(line_count)",
        approx_customers=_distinct_estimate_sql("customers"),
    )
    estimates = sketches.cube("state", "month").agg(*aggregates)
    return estimates.select(
        "grouped_by", "state", "month", "line_count", "approx_customers"
    )


def delivery_percentiles(facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentile of delivery days per state and ship mode.

    Delivery days have low cardinality, so an exact histogram is smaller than a quantile sketch.
    """
    keys = ("state", "ship_mode")
    histogram = (
        with_state_and_month(facts.where("ship_date IS NOT NULL"), geography)
        .groupBy(*keys, *named_columns(days=DELIVERY_DAYS))
        .agg(*named_columns(line_count="count(*)"))
    )
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return histogram_quantiles(histogram, keys, "days", quantiles)


def profile_columns(
    lines: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Profile nulls, lengths and approximate cardinality per batch and string column in one scan.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    aggregates = {"row_count": "count(*)"}
    stack_args = []
    for i, column in enumerate(columns):
        quoted = f"`{column}`"
        hashed = f"IF({quoted} IS NULL, NULL, xxhash64({quoted}))"
        aggregates |= {
            f"filled_{i}": f"count({quoted})",
            f"shortest_{i}": f"min(length({quoted}))",
            f"longest_{i}": f"max(length({quoted}))",
            f"sketch_{i}": f"hll_sketch_agg({hashed}, {_HLL_BITS})",
        }
        stack_args.append(
            f"{literal(column)}, filled_{i}, shortest_{i}, longest_{i}, sketch_{i}"
        )
    stack_aliases = "column_name, filled, shortest, longest, sketch"
    return (
        lines.selectExpr(
            "batch_seq", *(f"`{column}`" for column in columns), _MERGE_SALT_EXPR
        )
        .groupBy("batch_seq", "lane")
        .agg(*named_columns(aggregates))
        .selectExpr(
            "batch_seq",
            "row_count",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({stack_aliases})",
        )
        .groupBy("batch_seq", "column_name")
        .agg(
            *named_columns(
                row_count="sum(row_count)",
                null_count="sum(row_count - filled)",
                min_length="min(shortest)",
                max_length="max(longest)",
                approx_distinct=_distinct_estimate_sql("sketch"),
            )
        )
    )


def find_heavy_hitters(
    lines: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id"),
    support: float = 0.005,
) -> DataFrame:
    """Find values that occur in at least a `support` fraction of rows, via frequent-items sketches.

    Values with a frequency below half of `support` are never reported. The sketches are sized for
    an error of at most a quarter of `support`, and the cutoff is three quarters of `support`.
    """
    max_items_tracked = round(20 / support)
    top_k = round(2 / support)
    stack_args = ", ".join(f"{literal(column)}, `{column}`" for column in columns)
    sketch_sql = f"approx_top_k_accumulate(value, {max_items_tracked}) FILTER (WHERE value IS NOT NULL)"
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        lines.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
            _MERGE_SALT_EXPR,
        )
        .groupBy("column_name", "lane")
        .agg(*named_columns(total_rows="count(*)", sketch=sketch_sql))
        .groupBy("column_name")
        .agg(*named_columns(total_rows="sum(total_rows)", top=top_k_sql))
        .selectExpr(
            "column_name", "inline(top) AS (key_value, approx_rows)", "total_rows"
        )
        .where(f"approx_rows >= {0.75 * support} * total_rows")
    )


def estimate_defect_counts(
    lines: DataFrame,
    sampling_factor: int = 10,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the audit's defect counts by sampling one in `sampling_factor` line keys.

    Keys are sampled by hash with all of their rows, so duplicates remain detectable and the sample
    is deterministic regardless of storage layout.
    """
    key_hash = (
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in LINE_KEY)})"
    )
    sample = lines.where(f"{key_hash} <= {2**64 // sampling_factor - 2**63 - 1}L")
    return (
        audit_lines(sample, settings)
        .agg(*count_defects())
        .selectExpr(unpivot_defects("sampled_rows"))
        .selectExpr(
            "defect_type",
            "sampled_rows",
            f"{sampling_factor} * sampled_rows AS estimated_rows",
        )
        .withColumn("total_rows", lines.selectExpr("count(*)").scalar())
    )
