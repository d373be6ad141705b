SELECT
    order_id,
    product_sk,
    coalesce(f.customer_sk, s.customer_sk) AS customer_sk,
    coalesce(f.geography_sk, s.geography_sk) AS geography_sk,
    CASE [
        f.customer_sk IS NULL AND s.customer_sk IS NOT NULL,
        f.geography_sk IS NULL AND s.geography_sk IS NOT NULL
    ]
        WHEN [true, true] THEN 'both'
        WHEN [true, false] THEN 'customer'
        WHEN [false, true] THEN 'geography'
    END AS repaired
FROM fact_sales_order f JOIN {keyed_staged_lines} s USING (order_id, product_sk)
WHERE repaired IS NOT NULL
