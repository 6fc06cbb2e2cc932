SELECT full_date, day(full_date)::INT AS day, sum(revenue)::DECIMAL(20, 2) AS daily_revenue
FROM sales
WHERE (year, month) = (2017, 9)
GROUP BY ALL
ORDER BY ALL
