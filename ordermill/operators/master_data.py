"""Master data checks for conflicts among staged lines and between staging and the dimensions."""

from pyspark.sql import DataFrame

from ordermill.functions.measures import money_sum_or_zero
from ordermill.functions.sql import literal, named_columns
from ordermill.operators.components import find_connected_components
from ordermill.operators.keys import top_n_per_key, join_null_safe, union_all
from ordermill.schema import CUSTOMER, GEOGRAPHY_KEY, PRODUCT, Dimension

# Order-level attributes that should be identical on every line of an order.
ORDER_ATTRIBUTES = ("order_date", "customer_id", "ship_mode", "state", "postal_code")


def find_order_conflicts(staged: DataFrame) -> DataFrame:
    """Return the most frequent value and differing line count per order and conflicting attribute.

    Nearly all orders are consistent, so those are filtered out before unpivoting the attributes.
    """
    headers = (
        staged.where("order_id IS NOT NULL")
        .groupBy("order_id", *ORDER_ATTRIBUTES)
        .agg(*named_columns(lines="count(*)"))
    )
    conflicting_orders = (
        headers.groupBy("order_id")
        .agg(*named_columns(variants="count(*)", line_count="sum(lines)"))
        .where("variants > 1")
    )
    stack_args = ", ".join(
        f"{literal(name)}, CAST({name} AS STRING)" for name in ORDER_ATTRIBUTES
    )
    return (
        join_null_safe(headers, conflicting_orders, ["order_id"], "inner")
        .selectExpr(
            "*", f"stack({len(ORDER_ATTRIBUTES)}, {stack_args}) AS (attribute, value)"
        )
        .where("value IS NOT NULL")
        .groupBy("order_id", "attribute", "value")
        .agg(*named_columns(lines="sum(lines)", line_count="max(line_count)"))
        .groupBy("order_id", "attribute")
        .agg(
            *named_columns(
                value_count="count(*)",
                line_count="max(line_count)",
                usual_value="min(struct(-lines, value)).value",
                other_lines="sum(lines) - max(lines)",
            )
        )
        .where("value_count > 1")
    )


def _find_dimension_drift(
    staged: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    (business_key,), attributes = dimension.identity, dimension.attributes
    dimension_values = members.selectExpr(
        business_key, *(f"{name} AS held_{name}" for name in attributes)
    )
    stack_args = ", ".join(
        f"{literal(name)}, {name}, held_{name}" for name in attributes
    )
    group_keys = (
        "dimension",
        "business_id",
        "attribute",
        "staged_value",
        "dimension_value",
    )
    return (
        staged.groupBy(business_key, *attributes)
        .agg(*named_columns(lines="count(*)", latest="max(order_date)"))
        .join(dimension_values, business_key)
        .selectExpr(
            f"{literal(dimension.name)} AS dimension",
            f"{business_key} AS business_id",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, staged_value, dimension_value)",
            "lines",
            "latest",
        )
        .where("staged_value IS NOT NULL AND NOT (staged_value <=> dimension_value)")
        .groupBy(*group_keys)
        .agg(*named_columns(staged_rows="sum(lines)", last_order_date="max(latest)"))
    )


def find_attribute_drift(
    staged: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return staged customer and product attributes that differ from their dimension values."""
    return union_all(
        [
            _find_dimension_drift(staged, CUSTOMER, customers),
            _find_dimension_drift(staged, PRODUCT, products),
        ]
    )


def find_geography_conflicts(staged: DataFrame, geography: DataFrame) -> DataFrame:
    """Return all variants of each city and postal code with conflicting geography attributes."""
    columns = (*GEOGRAPHY_KEY, "country", "state", "region")
    aggregates = {
        "in_dimension": "bool_or(is_member)",
        "staged_rows": "count_if(NOT is_member)",
        "staged_sales": money_sum_or_zero("sales"),
    }
    variants = (
        union_all(
            [
                staged.selectExpr(*columns, "sales", "false AS is_member"),
                geography.selectExpr(*columns, "true AS is_member"),
            ]
        )
        .dropna(subset=GEOGRAPHY_KEY)
        .groupBy(*columns)
        .agg(*named_columns(aggregates))
    )
    variant_count = named_columns(
        variants=f"count(*) OVER (PARTITION BY {', '.join(GEOGRAPHY_KEY)})"
    )
    return variants.select(*columns, *variant_count, *aggregates).where("variants > 1")


def build_customer_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and segment, with effective dates.

    Lines are first deduplicated per customer and day, so the date range bounds each window's size.
    """
    daily_records = top_n_per_key(
        staged.dropna(subset=["customer_id", "order_date", "customer_name", "segment"]),
        ["customer_id", "order_date"],
        ["row_id DESC", "customer_name", "segment"],
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY order_date)"
    attributes = "struct(customer_name, segment)"
    return (
        daily_records.selectExpr(
            "*", f"{attributes} <=> lag({attributes}) {customer_window} AS is_unchanged"
        )
        .where("NOT is_unchanged")
        .selectExpr(
            "customer_id",
            f"row_number() {customer_window} AS version_no",
            "customer_name",
            "segment",
            "order_date AS effective_from",
            f"lead(order_date) {customer_window} AS effective_to",
        )
        .selectExpr("*", "effective_to IS NULL AS is_current")
    )


def resolve_customer_identities(staged: DataFrame) -> DataFrame:
    """Map each customer id to the smallest id transitively linked to it by name and postal code.

    Ids that share a match key are linked to the smallest of them rather than pairwise, so the edge
    count stays linear in the number of ids, even for a very common name.
    """
    customers = staged.where("customer_id IS NOT NULL")
    customers = customers.select(
        "customer_id", "customer_name", "postal_code"
    ).distinct()
    match_keys = ("name", "postal_code")
    nodes = customers.where(
        "trim(customer_name) != '' AND trim(postal_code) != ''"
    ).selectExpr(
        "customer_id AS node",
        "regexp_replace(trim(lower(customer_name)), '  +', ' ') AS name",
        "postal_code",
    )
    shared_keys = (
        nodes.groupBy(*match_keys)
        .agg(*named_columns(parent="min(node)", ids="count(*)"))
        .where("ids > 1")
    )
    edges = join_null_safe(nodes, shared_keys, match_keys, "inner").where(
        "node != parent"
    )
    components = find_connected_components(edges.select("node", "parent"))

    component_sizes = components.groupBy("parent").agg(
        *named_columns(group_size="count(*) + 1")
    )
    child_nodes = join_null_safe(components, component_sizes, ["parent"], "inner")
    id_mapping = union_all(
        [child_nodes, component_sizes.selectExpr("parent AS node", "*")]
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(
            id_mapping.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr(
            "customer_id",
            "coalesce(parent, customer_id) AS master_customer_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
