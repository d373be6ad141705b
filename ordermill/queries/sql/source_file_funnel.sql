WITH steps AS (
    WITH incoming_orders AS (FROM {judged_lines})
    SELECT source_file, sales, CASE
        WHEN NOT is_sound THEN 'dropped_logic'
        WHEN drop_reason IS NOT NULL THEN 'dropped_duplicate'
        WHEN is_staged THEN 'already_staged'
        WHEN breaks_limit THEN 'rejected'
        WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date IS NULL
            THEN 'staged_only'
        ELSE 'reaches_fact'
    END AS step
    FROM {screened_incoming_lines}
)
SELECT
    source_file,
    count(*) AS raw_rows,
    count(*) FILTER (step = 'dropped_logic') AS dropped_logic,
    count(*) FILTER (step = 'dropped_duplicate') AS dropped_duplicate,
    count(*) FILTER (step = 'already_staged') AS already_staged,
    count(*) FILTER (step = 'rejected') AS rejected,
    count(*) FILTER (step = 'staged_only') AS staged_only,
    count(*) FILTER (step = 'reaches_fact') AS reaches_fact,
    coalesce(sum(round(sales, 2)) FILTER (step = 'reaches_fact'), 0) AS fact_sales
FROM steps
GROUP BY source_file
