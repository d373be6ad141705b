SELECT
    order_id, product_id, ingest_ord, source_file, order_date, sales, quantity,
    count(*) OVER (PARTITION BY order_id, product_id) AS copies
FROM {judged_lines}
WHERE is_sound
QUALIFY drop_reason IS NULL
