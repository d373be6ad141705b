-- Each raw batch cleaned alone, and screened like an incoming batch.
WITH incoming_orders AS (
    SELECT * REPLACE (
        CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END
            AS postal_code
    )
    FROM {judged_lines}
    WHERE is_sound
    QUALIFY row_number() OVER (
        PARTITION BY batch_seq, order_id, product_id ORDER BY sales DESC NULLS LAST, ingest_ord
    ) = 1
)
FROM {screened_incoming_lines}
