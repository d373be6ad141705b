WITH facts AS (
    FROM {sales_report_extract}
    LEFT JOIN (SELECT customer_id, rank_in_segment FROM {customer_ranks}) USING (customer_id)
), fates AS (
    SELECT
        unnest(['dm_sales_by_state_month', 'dm_products_by_state', 'dm_best_customers'])
            AS mart_name,
        unnest([
            if(city IS NULL, 'unmatched', 'held'),
            if(city IS NULL OR product_id IS NULL, 'unmatched', 'held'),
            if(customer_id IS NULL, 'unmatched', if(rank_in_segment > 10, 'cut', 'held'))
        ]) AS fate,
        sales
    FROM facts
)
SELECT
    mart_name,
    count(fate) AS fact_rows,
    coalesce(sum(sales), 0) AS fact_sales,
    coalesce(sum(sales) FILTER (fate = 'held'), 0) AS mart_sales,
    count(*) FILTER (fate = 'unmatched') AS unmatched_rows,
    coalesce(sum(sales) FILTER (fate = 'unmatched'), 0) AS unmatched_sales,
    coalesce(sum(sales) FILTER (fate = 'cut'), 0) AS cut_sales
FROM unnest([
    'dm_sales_by_state_month', 'dm_best_customers', 'dm_products_by_state'
]) marts (mart_name)
LEFT JOIN fates USING (mart_name)
GROUP BY mart_name
