WITH days AS (
    SELECT
        full_date AS as_of,
        sum(revenue)::DECIMAL(20, 2) AS day_revenue,
        count(DISTINCT order_id) AS day_orders,
        if(lag(full_date) OVER by_day >= full_date - 7, lag(day_revenue) OVER by_day, NULL) AS previous
    FROM sales
    GROUP BY full_date
    WINDOW by_day AS (ORDER BY full_date)
)
SELECT
    as_of,
    day_revenue,
    day_orders,
    (SELECT sum(revenue)::DECIMAL(20, 2) FROM sales WHERE full_date BETWEEN as_of - 7 AND as_of) AS window_revenue,
    (SELECT count(DISTINCT order_id) FROM sales WHERE full_date BETWEEN as_of - 7 AND as_of) AS window_orders,
    coalesce((day_revenue - previous) * 100 / nullif(previous, 0), 0) AS growth_pct,
    (
        SELECT count(*) FROM sales
        WHERE full_date < as_of - 10 AND order_status IN ('processing', 'invoiced', 'shipped')
    ) AS overdue_items
FROM days
