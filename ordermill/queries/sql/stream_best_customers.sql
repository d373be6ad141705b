FROM {mart_best_customers}
