WITH cleaned AS (FROM {screened_batches}),
outcomes AS (
    SELECT ingest_ord, round(sales, 2) AS staged_sales, CASE
        WHEN is_staged OR EXISTS (
            FROM cleaned earlier
            WHERE [earlier.order_id, earlier.product_id]
                    IS NOT DISTINCT FROM [c.order_id, c.product_id]
                AND earlier.batch_seq < c.batch_seq
                AND NOT earlier.breaks_limit
        ) THEN 'skipped'
        WHEN breaks_limit THEN 'rejected'
        ELSE 'inserted'
    END AS outcome
    FROM cleaned c
)
SELECT
    batch_seq,
    count(*) AS raw_rows,
    count(outcome) AS cleaned_rows,
    count(*) FILTER (outcome = 'skipped') AS skipped_rows,
    count(*) FILTER (outcome = 'rejected') AS rejected_rows,
    count(*) FILTER (outcome = 'inserted') AS inserted_rows,
    coalesce(sum(staged_sales) FILTER (outcome = 'inserted'), 0) AS inserted_sales,
    ((SELECT count(*) FROM staged_orders) + sum(inserted_rows) OVER (ORDER BY batch_seq))::BIGINT
        AS staged_after
FROM order_lines_raw LEFT JOIN outcomes USING (ingest_ord)
GROUP BY batch_seq
