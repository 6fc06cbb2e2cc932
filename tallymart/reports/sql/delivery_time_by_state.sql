WITH deliveries AS (
    SELECT
        customer_id AS customer_key,
        order_purchase_timestamp::DATE AS purchased,
        (order_delivered_customer_date::DATE - purchased)::INT AS days
    FROM stg_orders
    WHERE days >= 0
)
SELECT
    customer_state,
    year(purchased)::INT AS year,
    'Q' || quarter(purchased) AS quarter,
    count(*) AS deliveries,
    avg(days) AS avg_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    count(*) FILTER (days > 10) AS slow_deliveries
FROM deliveries
LEFT JOIN customers USING (customer_key)
GROUP BY ALL
