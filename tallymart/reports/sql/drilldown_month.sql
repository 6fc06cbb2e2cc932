SELECT
    month,
    monthname(full_date) AS month_name,
    sum(revenue)::DECIMAL(20, 2) AS monthly_revenue,
    count(*) AS total_orders
FROM sales
WHERE year = 2017
GROUP BY ALL
ORDER BY ALL
