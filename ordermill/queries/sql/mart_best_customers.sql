SELECT * REPLACE (total_sales::DOUBLE AS total_sales)
FROM {customer_ranks}
WHERE rank_in_segment <= 10
