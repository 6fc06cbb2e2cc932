SELECT
    dayname(full_date) AS day_of_week,
    isodow(full_date) > 5 AS is_weekend,
    count(DISTINCT order_id) AS total_orders,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    round((total_revenue * 1000)::BIGINT // total_orders * 0.001, 2)::DECIMAL(20, 2) AS avg_order_value
FROM sales
GROUP BY 1, 2
ORDER BY total_revenue DESC NULLS LAST, day_of_week
