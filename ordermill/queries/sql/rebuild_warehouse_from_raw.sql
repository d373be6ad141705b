WITH no_lines AS (FROM staged_orders WHERE false),
no_customers AS (FROM dim_customer WHERE false),
no_products AS (FROM dim_product WHERE false),
no_places AS (FROM dim_geography WHERE false),
no_facts AS (FROM fact_sales_order WHERE false),
new_lines AS (
    WITH incoming_orders AS (FROM {clean_orders}), staged_orders AS (FROM no_lines)
    FROM {load_staging}
), facts AS (
    WITH
        staged_orders AS (FROM new_lines),
        dim_customer AS (FROM no_customers),
        dim_product AS (FROM no_products),
        dim_geography AS (FROM no_places),
        fact_sales_order AS (FROM no_facts)
    FROM {pending_facts}
)
SELECT
    product_id,
    product_name,
    state,
    sum(sales)::DOUBLE AS total_sales,
    dense_rank() OVER (PARTITION BY state ORDER BY sum(sales) DESC NULLS FIRST) AS rank_top,
    dense_rank() OVER (PARTITION BY state ORDER BY sum(sales) NULLS LAST) AS rank_bottom
FROM facts
WHERE geography_sk IS NOT NULL
GROUP BY product_id, product_name, state
