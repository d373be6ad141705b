WITH days AS (
    FROM staged_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        AND customer_name IS NOT NULL AND segment IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_date ORDER BY row_id DESC, customer_name, segment
    ) = 1
), changes AS (
    FROM days
    QUALIFY [customer_name, segment] IS DISTINCT FROM
        lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT
    customer_id,
    (row_number() OVER history)::INT AS version_no,
    customer_name,
    segment,
    order_date AS effective_from,
    lead(order_date) OVER history AS effective_to,
    effective_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
