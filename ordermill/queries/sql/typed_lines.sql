-- The raw lines with their numbers and dates typed; unreadable text is null.
WITH readings AS (
    SELECT
        * EXCLUDE (row_id, sales, quantity, discount, profit, order_date, ship_date),
        CASE WHEN regexp_full_match(
            COLUMNS('^(row_id|sales|quantity|discount|profit)$'),
            ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
        ) THEN TRY_CAST(
            trim(COLUMNS('^(row_id|sales|quantity|discount|profit)$')) AS DECIMAL(24, 4)
        ) END,
        CASE WHEN regexp_full_match(COLUMNS('_date$'), '( \d|\d\d?)-\d\d?-\d\d\d\d')
            AND COLUMNS('_date$') NOT LIKE '%-0000'
            THEN try_strptime(trim(COLUMNS('_date$')), '%d-%m-%Y')::DATE
        END
    FROM order_lines_raw
)
SELECT * REPLACE (
    CASE WHEN row_id = floor(row_id) THEN TRY_CAST(row_id AS BIGINT) END AS row_id,
    CASE WHEN quantity = floor(quantity) THEN TRY_CAST(quantity AS BIGINT) END AS quantity
)
FROM readings
