SELECT
    order_id,
    full_date AS order_date,
    order_status,
    customer_key,
    days_pending,
    count(*) AS item_rows,
    sum(revenue)::DECIMAL(20, 2) AS order_revenue,
    customer_unique_id,
    customer_city,
    customer_state
FROM overdue
LEFT JOIN customers USING (customer_key)
GROUP BY ALL
