SELECT
    order_id,
    product_id,
    count(*) AS copies,
    count(DISTINCT source_file) AS file_count,
    count(DISTINCT [sales]) AS distinct_sales,
    min(sales) AS min_sales,
    max(sales) AS max_sales,
    min(ingest_ord) AS first_ingest_ord,
    min(ingest_ord) FILTER (drop_reason IS NULL) AS kept_ingest_ord
FROM {judged_lines}
GROUP BY ALL
HAVING copies > 1
