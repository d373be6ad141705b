WITH alone AS (
    SELECT
        batch_seq,
        [defect FOR defect IN defects IF defect NOT LIKE '%Duplicate%'] || [
            if(row_number() OVER same_key > 1, 'Duplicate Rows', ''),
            if(row_number() OVER same_sales > 1, 'Special Duplicates', '')
        ] AS found
    FROM {audited_lines}
    WINDOW
        same_key AS (PARTITION BY batch_seq, order_id, product_id ORDER BY ingest_ord),
        same_sales AS (
            PARTITION BY batch_seq, order_id, product_id, sales_value ORDER BY ingest_ord
        )
)
SELECT
    batch_seq,
    defect_type,
    count(*) AS batch_rows,
    count(*) FILTER (defect_type IN found) AS defect_rows,
    defect_rows / batch_rows AS defect_rate,
    lag(defect_rate) OVER (PARTITION BY defect_type ORDER BY batch_seq) AS previous_rate
FROM (SELECT *, unnest((SELECT list(defect_type) FROM {defect_wording})) AS defect_type FROM alone)
GROUP BY batch_seq, defect_type
