SELECT
    year,
    quarter,
    category_name,
    row_number() OVER (PARTITION BY year, quarter, category_name ORDER BY count(*) DESC, product_key)::INT AS position,
    product_key,
    count(*) AS units,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM sales
JOIN products USING (product_key)
GROUP BY year, quarter, category_name, product_key
QUALIFY position <= 10
