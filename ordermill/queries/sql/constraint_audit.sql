WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM incoming_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), places AS (
    SELECT city, postal_code, country, state, region FROM incoming_orders
    UNION
    SELECT city, postal_code, country, state, region FROM dim_geography
), violations AS (
    SELECT 'not_null' AS rule, column_name FROM cells
    WHERE value IS NULL AND column_name IN (
        'row_id', 'order_id', 'order_date', 'customer_id', 'product_id', 'city', 'postal_code'
    )
    UNION ALL
    SELECT 'too_long', column_name FROM cells
    WHERE length(value) > CASE
        WHEN column_name = 'postal_code' THEN 32
        WHEN column_name IN ('country', 'city', 'state') THEN 128
        WHEN column_name IN ('customer_name', 'product_name') THEN 256
        ELSE 64
    END
    UNION ALL
    SELECT 'out_of_range', column_name
    FROM (SELECT *, TRY_CAST(value AS DECIMAL(24, 4)) AS number FROM cells)
    WHERE CASE
        WHEN column_name IN ('sales', 'profit') THEN abs(round(number, 2)) >= 10000000000000000
        WHEN column_name = 'discount' THEN abs(number) >= 100000
        WHEN column_name = 'quantity' THEN number NOT BETWEEN -2147483648 AND 2147483647
    END
    UNION ALL
    SELECT 'duplicate_key', 'order_id/product_id' FROM incoming_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id) > 1
    UNION ALL
    SELECT 'key_conflict', 'city/postal_code' FROM incoming_orders i
    WHERE EXISTS (
        FROM places p
        WHERE p.city = i.city AND p.postal_code = i.postal_code
            AND [p.country, p.state, p.region] IS DISTINCT FROM [i.country, i.state, i.region]
    )
)
SELECT rule, column_name, count(*) AS violating_rows FROM violations GROUP BY ALL
