SELECT
    year,
    quarter,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    year || '-' || quarter AS period,
    format('{:,}', round_even(total_revenue, 0)::BIGINT) AS revenue_label
FROM sales
GROUP BY year, quarter
ORDER BY ALL
