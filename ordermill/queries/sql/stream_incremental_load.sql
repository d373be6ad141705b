WITH staged AS (
    SELECT * REPLACE (round(sales, 2) AS sales)
    FROM {screened_batches}
    WHERE NOT breaks_limit
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY batch_seq) = 1
), customers AS (
    SELECT customer_id, segment FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY batch_seq, sales DESC, row_id, customer_name, segment
    ) = 1
), places AS (
    SELECT country, state, city, postal_code, region FROM staged
    GROUP BY country, state, city, postal_code, region, batch_seq
    QUALIFY row_number() OVER (
        PARTITION BY city, postal_code ORDER BY batch_seq, count(*) DESC, country, state, region
    ) = 1
)
SELECT
    order_id, product_id, customer_id, c.segment, p.state, order_date,
    (ship_date - order_date)::INT AS delivery_days,
    sales::DECIMAL(18, 2) AS sales,
    quantity::INT AS quantity
FROM staged s
JOIN customers c USING (customer_id)
LEFT JOIN places p
    ON p.city = s.city AND p.postal_code = s.postal_code
    AND [p.country, p.state, p.region] IS NOT DISTINCT FROM [s.country, s.state, s.region]
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
