SELECT
    strftime(full_date, '%Y%m') AS yyyymm,
    count(*) FILTER (completed_at < TIMESTAMP '2018-05-01') AS rows_before,
    (sum(revenue) FILTER (completed_at < TIMESTAMP '2018-05-01'))::DECIMAL(20, 2) AS revenue_before,
    count(*) AS rows_after,
    sum(revenue)::DECIMAL(20, 2) AS revenue_after,
    rows_after > rows_before AS reloaded
FROM sales
GROUP BY yyyymm
