SELECT
    ['day', 'month', 'quarter', 'year', 'all'][1 + bit_count(grouping(year, quarter, month, day))] AS level,
    year,
    quarter,
    month,
    day,
    count(*) AS units,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders
FROM (SELECT *, day(full_date)::INT AS day FROM sales)
GROUP BY ROLLUP (year, quarter, month, day)
HAVING units > 0
