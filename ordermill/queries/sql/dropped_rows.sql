SELECT
    ingest_ord, drop_reason, array_to_string(defects, ';') AS defect_types, source_file,
    row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    country, city, state, postal_code, region, product_id, category, sub_category, product_name,
    sales, quantity, discount, profit
FROM {audited_lines}
JOIN (SELECT ingest_ord, drop_reason FROM {judged_lines}) USING (ingest_ord)
WHERE drop_reason IS NOT NULL
