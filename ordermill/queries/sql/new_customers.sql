-- The customers that a dimension load adds, under one possible choice of surrogate keys.
SELECT
    (SELECT coalesce(max(customer_sk), 0) FROM dim_customer)
        + row_number() OVER (ORDER BY customer_id) AS customer_sk,
    customer_id, customer_name, segment
FROM (
    FROM staged_orders ANTI JOIN dim_customer USING (customer_id)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sales DESC, row_id, customer_name, segment
    ) = 1
)
