SELECT
    verdict,
    coalesce(drop_reason, 'Kept') AS outcome,
    count(*) AS row_count,
    sum(sales_value) AS total_sales
FROM {audited_lines} JOIN {judged_lines} USING (ingest_ord)
GROUP BY ALL
