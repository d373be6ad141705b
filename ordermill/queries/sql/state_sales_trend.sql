WITH facts AS (
    SELECT state, date_trunc('month', order_date) AS first_day, sales
    FROM fact_sales_order JOIN dim_geography USING (geography_sk)
), grid AS (
    SELECT state, unnest(
        (SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM facts)
    ) AS first_day
    FROM (SELECT DISTINCT state FROM facts)
), series AS (
    SELECT g.state, g.first_day, coalesce(sum(sales), 0) AS total_sales
    FROM grid g
    LEFT JOIN facts f ON f.state IS NOT DISTINCT FROM g.state AND f.first_day = g.first_day
    GROUP BY ALL
)
SELECT
    state,
    strftime(first_day, '%Y-%m') AS month,
    total_sales,
    lag(total_sales) OVER months AS previous_month_sales,
    lag(total_sales, 12) OVER months AS year_ago_sales,
    total_sales::DOUBLE / nullif(year_ago_sales, 0) AS year_ratio,
    sum(total_sales) OVER (PARTITION BY state, year(first_day) ORDER BY first_day)
        AS year_to_date_sales
FROM series
WINDOW months AS (PARTITION BY state ORDER BY first_day)
