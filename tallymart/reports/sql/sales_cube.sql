SELECT
    grouping(year) = 1 AS all_years,
    grouping(customer_state) = 1 AS all_states,
    grouping(category_name) = 1 AS all_categories,
    year,
    customer_state,
    category_name,
    count(*) AS units,
    count(DISTINCT order_id) AS total_orders,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM sales
LEFT JOIN customers USING (customer_key)
LEFT JOIN products USING (product_key)
GROUP BY CUBE (year, customer_state, category_name)
HAVING units > 0
