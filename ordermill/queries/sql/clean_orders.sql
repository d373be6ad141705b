SELECT
    ingest_ord,
    row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    country, city, state, postal_code, region, product_id, category, sub_category, product_name,
    sales, quantity, discount, profit
FROM (
    SELECT * REPLACE (
        CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END
            AS postal_code
    )
    FROM {judged_lines}
    WHERE drop_reason IS NULL
)
