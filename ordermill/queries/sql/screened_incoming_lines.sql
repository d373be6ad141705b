-- The incoming rows, with whether their key is staged and whether they break a staging limit.
SELECT
    *,
    EXISTS (
        FROM staged_orders s
        WHERE s.order_id IS NOT DISTINCT FROM i.order_id
            AND s.product_id IS NOT DISTINCT FROM i.product_id
    ) AS is_staged,
    (
        row_id IS NULL
        OR length(postal_code) > 32
        OR greatest(length(country), length(city), length(state)) > 128
        OR greatest(length(customer_name), length(product_name)) > 256
        OR greatest(
            length(order_id), length(ship_mode), length(customer_id), length(segment),
            length(region), length(product_id), length(category), length(sub_category)
        ) > 64
        OR greatest(abs(round(sales, 2)), abs(round(profit, 2))) >= 10000000000000000
        OR abs(discount) >= 100000
        OR quantity NOT BETWEEN -2147483648 AND 2147483647
    ) IS TRUE AS breaks_limit
FROM incoming_orders i
