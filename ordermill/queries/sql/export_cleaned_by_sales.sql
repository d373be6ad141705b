SELECT
    row_number() OVER (ORDER BY sales DESC NULLS LAST, ingest_ord) AS position,
    ingest_ord, order_id, product_id, sales
FROM {clean_orders}
