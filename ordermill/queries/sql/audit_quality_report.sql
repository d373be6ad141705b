SELECT
    source_file,
    count(*) AS total_rows,
    count(*) FILTER (verdict = 'Valid') AS valid_rows,
    count(*) FILTER (verdict != 'Valid') AS invalid_rows,
    count(*) FILTER (verdict = 'Invalid Remove') AS invalid_removed_rows,
    count(*) FILTER (verdict = 'Invalid Fix') AS invalid_fixed_rows,
    (round_even(10000 * valid_rows / total_rows, 0) / 100)::DECIMAL(5, 2) AS validation_pct
FROM {audited_lines}
GROUP BY source_file
