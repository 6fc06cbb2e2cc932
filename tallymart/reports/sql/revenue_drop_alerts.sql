WITH daily AS (
    SELECT customer_state AS state, full_date AS day, sum(revenue) AS revenue
    FROM sales
    LEFT JOIN customers USING (customer_key)
    GROUP BY ALL
),
calendar AS (
    SELECT
        customer_state,
        unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM daily))::DATE AS full_date
    FROM (SELECT DISTINCT state AS customer_state FROM daily)
)
SELECT
    calendar.*,
    coalesce(revenue, 0)::DECIMAL(20, 2) AS daily_revenue,
    (sum(revenue) OVER prior_week)::DECIMAL(20, 2) AS prior_week_revenue
FROM calendar
LEFT JOIN daily ON state IS NOT DISTINCT FROM customer_state AND day = full_date
WINDOW prior_week AS (PARTITION BY customer_state ORDER BY full_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER prior_week = 7 AND prior_week_revenue > 0 AND prior_week_revenue > 14 * daily_revenue
