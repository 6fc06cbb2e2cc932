SELECT
    category_name,
    full_date,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS daily_revenue,
    sum(daily_revenue) OVER (PARTITION BY category_name, year, month ORDER BY full_date)::DECIMAL(20, 2)
        AS mtd_revenue,
    sum(daily_revenue) OVER (PARTITION BY category_name, year, quarter ORDER BY full_date)::DECIMAL(20, 2)
        AS qtd_revenue,
    sum(daily_revenue) OVER (PARTITION BY category_name, year ORDER BY full_date)::DECIMAL(20, 2) AS ytd_revenue
FROM sales
JOIN products USING (product_key)
GROUP BY category_name, full_date, year, quarter, month
