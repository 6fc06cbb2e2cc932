SELECT
    full_date,
    sum(revenue)::DECIMAL(20, 2) AS daily_revenue,
    count(DISTINCT order_id) AS total_orders,
    lag(daily_revenue) OVER (ORDER BY full_date) AS previous_day_revenue,
    round(
        ((daily_revenue - previous_day_revenue) * 10000000)::BIGINT
        // nullif(previous_day_revenue * 100, 0)::BIGINT * 0.001,
        2
    )::DECIMAL(20, 2) AS daily_growth_percent
FROM this_week
GROUP BY 1
ORDER BY 1 DESC
