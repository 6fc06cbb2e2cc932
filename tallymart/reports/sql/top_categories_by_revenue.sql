SELECT category_name, sum(revenue)::DECIMAL(20, 2) AS revenue_this_week
FROM this_week
JOIN products USING (product_key)
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST
LIMIT 10
