SELECT
    verdict,
    count(ingest_ord) AS row_count,
    (round_even(1000 * row_count / nullif(sum(row_count) OVER (), 0), 0) / 10)::DECIMAL(4, 1)
        AS share_pct
FROM (VALUES ('Valid'), ('Invalid Fix'), ('Invalid Remove')) verdicts (verdict)
LEFT JOIN {audited_lines} USING (verdict)
GROUP BY verdict
