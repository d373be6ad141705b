SELECT
    row_id + 1 AS gap_start,
    next_id - 1 AS gap_end,
    TRY_CAST(next_id::HUGEINT - row_id - 1 AS BIGINT) AS missing_count
FROM (SELECT row_id, lead(row_id) OVER (ORDER BY row_id) AS next_id FROM {clean_orders})
WHERE next_id::HUGEINT - row_id > 1
