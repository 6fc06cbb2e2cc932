SELECT
    full_date,
    sum(revenue)::DECIMAL(20, 2) AS daily_revenue,
    count(DISTINCT order_id) AS total_orders,
    lag(daily_revenue) OVER (ORDER BY full_date) AS previous_day_revenue
FROM this_week
GROUP BY 1
ORDER BY 1
