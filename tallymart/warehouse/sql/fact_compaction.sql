SELECT
    date_key // 100 AS purchase_month,
    count(DISTINCT completed_at < TIMESTAMP '2018-05-01') AS loads,
    count(*) AS row_count,
    sum(revenue)::DECIMAL(20, 2) AS revenue
FROM sales
GROUP BY ALL
