SELECT
    seller_id,
    seller_city,
    seller_state,
    count(*) AS units,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT product_key) AS products_sold,
    (SELECT count(DISTINCT order_id) FROM overdue WHERE overdue.seller_id = sales.seller_id) AS delayed_orders
FROM sales
LEFT JOIN sellers USING (seller_id)
WHERE seller_id IS NOT NULL
GROUP BY 1, 2, 3
