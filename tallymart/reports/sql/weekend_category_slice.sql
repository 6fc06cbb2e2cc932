SELECT
    quarter,
    category_name_english,
    count(*) AS units,
    count(DISTINCT order_id) AS total_orders,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    round((total_revenue * 1000)::BIGINT // total_orders * 0.001, 2)::DECIMAL(20, 2) AS avg_order_value
FROM sales
LEFT JOIN products USING (product_key)
WHERE year = 2017 AND isodow(full_date) > 5 AND order_status IN ('shipped', 'delivered')
GROUP BY 1, 2
