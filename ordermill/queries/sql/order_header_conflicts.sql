WITH counted AS (
    SELECT order_id, attribute, value, count(*) AS lines
    FROM (
        SELECT
            order_id,
            unnest(['order_date', 'customer_id', 'ship_mode', 'state', 'postal_code']) AS attribute,
            unnest([order_date::VARCHAR, customer_id, ship_mode, state, postal_code]) AS value
        FROM staged_orders
        WHERE order_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    order_id,
    attribute,
    count(value) AS value_count,
    sum(lines)::BIGINT AS line_count,
    first(value ORDER BY lines DESC, value) FILTER (value IS NOT NULL) AS usual_value,
    (sum(lines) FILTER (value IS NOT NULL) - max(lines) FILTER (value IS NOT NULL))::BIGINT
        AS other_lines
FROM counted
GROUP BY order_id, attribute
HAVING value_count > 1
