WITH dated AS (
    SELECT *, min(full_date) OVER (PARTITION BY customer_unique_id) AS first_date FROM buyer_sales
),
cells AS (
    SELECT
        strftime(first_date, '%Y%m') AS cohort,
        date_diff('month', first_date, full_date)::INT AS months_since,
        count(DISTINCT customer_unique_id) AS active_buyers,
        sum(revenue)::DECIMAL(20, 2) AS total_revenue
    FROM dated
    GROUP BY ALL
)
SELECT cohort, months_since, cohort_buyers, active_buyers, total_revenue, active_buyers / cohort_buyers AS retention
FROM cells
JOIN (SELECT cohort, active_buyers AS cohort_buyers FROM cells WHERE months_since = 0) USING (cohort)
