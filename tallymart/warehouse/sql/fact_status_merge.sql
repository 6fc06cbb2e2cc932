SELECT order_id, date_key, product_key, revenue, order_status, delivered_date_key, false AS changed
FROM sales
ANTI JOIN latest_updates USING (order_id)
UNION ALL
SELECT
    order_id,
    date_key,
    product_key,
    revenue,
    news.order_status,
    strftime(order_delivered_customer_date, '%Y%m%d')::INT AS new_key,
    news.order_status IS DISTINCT FROM sales.order_status OR new_key IS DISTINCT FROM delivered_date_key
FROM sales
JOIN latest_updates news USING (order_id)
