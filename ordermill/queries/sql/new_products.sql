-- The products that a dimension load adds, under one possible choice of surrogate keys.
SELECT
    (SELECT coalesce(max(product_sk), 0) FROM dim_product)
        + row_number() OVER (ORDER BY product_id) AS product_sk,
    product_id, product_name, sub_category, category
FROM (
    FROM staged_orders ANTI JOIN dim_product USING (product_id)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY sales DESC, row_id, product_name, sub_category, category
    ) = 1
)
