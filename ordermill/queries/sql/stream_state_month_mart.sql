FROM {mart_sales_by_state_month}
