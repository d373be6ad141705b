WITH bad AS (
    SELECT
        city,
        postal_code,
        CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END
            AS fixed_code,
        count(*) AS row_count
    FROM order_lines_raw
    WHERE postal_code IS NULL OR length(postal_code) != 5
    GROUP BY ALL
)
SELECT
    city, postal_code, fixed_code,
    CASE
        WHEN postal_code IS NULL THEN 'missing'
        WHEN length(postal_code) > 5 THEN 'too_long'
        WHEN EXISTS (FROM dim_geography g WHERE g.city = bad.city AND g.postal_code = fixed_code)
            THEN 'confirmed'
        ELSE 'unconfirmed'
    END AS status,
    row_count
FROM bad
