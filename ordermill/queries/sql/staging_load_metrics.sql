SELECT
    (SELECT count(*) FROM incoming_orders) AS input_rows,
    (SELECT count(*) FROM staged_orders) AS existing_rows,
    count(*) AS after_dedup,
    count(*) FILTER (is_staged) AS skipped_rows,
    count(*) FILTER (NOT is_staged AND breaks_limit) AS rejected_rows,
    count(*) FILTER (NOT is_staged AND NOT breaks_limit) AS inserted_rows,
    (SELECT count(*) FROM staged_orders) + inserted_rows AS final_rows
FROM {chosen_incoming_lines}
