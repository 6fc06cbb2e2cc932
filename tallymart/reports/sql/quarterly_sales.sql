SELECT
    year,
    quarter,
    sum(unit_price)::DECIMAL(20, 2) AS total_sales_amount,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders
FROM sales
GROUP BY ALL
ORDER BY ALL
