SELECT
    first_file,
    source_file AS repeat_file,
    count(*) AS repeated_rows,
    count(DISTINCT [order_id, product_id]) AS repeated_keys,
    count(*) FILTER (sales IS DISTINCT FROM first_sales) AS changed_sales_rows
FROM (
    SELECT *, first(source_file) OVER copies AS first_file, first(sales) OVER copies AS first_sales
    FROM {typed_lines}
    WINDOW copies AS (PARTITION BY order_id, product_id ORDER BY ingest_ord)
    QUALIFY row_number() OVER copies > 1
)
GROUP BY ALL
