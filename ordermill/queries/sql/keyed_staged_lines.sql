-- The staged row that a fact load takes for each key, with the surrogate keys that it finds.
WITH complete AS (
    FROM staged_orders
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT s.*, customer_sk, product_sk, geography_sk
FROM (WITH staged_orders AS (FROM complete) FROM {chosen_staged_lines}) s
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_geography g
    ON [s.country, s.state, s.city, s.postal_code, s.region]
        IS NOT DISTINCT FROM [g.country, g.state, g.city, g.postal_code, g.region]
