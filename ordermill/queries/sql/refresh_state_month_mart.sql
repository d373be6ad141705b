WITH all_facts AS (
    SELECT *, false AS is_new FROM fact_sales_order UNION ALL SELECT *, true FROM {load_sales_fact}
), cells AS (
    SELECT
        state,
        strftime(order_date, '%Y-%m') AS month,
        count(*) FILTER (is_new) AS new_facts,
        CASE new_facts WHEN count(*) THEN 'added' WHEN 0 THEN 'kept' ELSE 'refreshed' END AS change
    FROM all_facts JOIN dim_geography USING (geography_sk)
    GROUP BY state, month
)
SELECT mart.*, new_facts, change
FROM (WITH fact_sales_order AS (FROM all_facts) FROM {mart_sales_by_state_month}) mart
JOIN cells ON cells.state IS NOT DISTINCT FROM mart.state AND cells.month = mart.month
