WITH days AS (SELECT full_date, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders FROM this_week GROUP BY 1),
latest_first AS (
    SELECT list(revenue ORDER BY full_date DESC) AS revenues, max_by(orders, full_date) AS orders FROM days
)
SELECT
    coalesce(revenues[1], 0)::DECIMAL(20, 2) AS revenue_yesterday,
    coalesce(orders, 0) AS orders_yesterday,
    coalesce((revenues[1] - revenues[2]) * 100 / nullif(revenues[2], 0), 0) AS growth_pct
FROM latest_first
