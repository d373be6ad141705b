-- One screened incoming row per key, in the order of preference of every load. Nulls sort last.
FROM {screened_incoming_lines}
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY sales DESC, row_id, order_date, ship_date, ship_mode, customer_id, customer_name,
        segment, country, city, state, postal_code, region, category, sub_category, product_name,
        quantity, discount, profit
) = 1
