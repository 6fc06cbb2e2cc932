SELECT
    year,
    quarter,
    month,
    monthname(full_date) AS month_name,
    sum(revenue)::DECIMAL(20, 2) AS revenue,
    count(*) AS units
FROM sales
GROUP BY ALL
