SELECT
    row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    country, city, state, postal_code, region, product_id, category, sub_category, product_name,
    round(sales, 2)::DECIMAL(18, 2) AS sales,
    quantity::INT AS quantity,
    discount::DECIMAL(9, 4) AS discount,
    round(profit, 2)::DECIMAL(18, 2) AS profit,
    'clean_dataset' AS source_file_name,
    NULL::VARCHAR AS source_month,
    NULL::TIMESTAMP AS batch_loaded_at,
    NULL::BIGINT AS batch_seq
FROM {chosen_incoming_lines}
WHERE NOT is_staged AND NOT breaks_limit
