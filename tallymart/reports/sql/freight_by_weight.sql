SELECT
    category_name_english,
    if(weight_g > 0, ceil(weight_g / 1000), NULL)::INT AS weight_kg,
    count(*) AS units,
    sum(freight_value)::DECIMAL(20, 2) AS total_freight,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    round((total_freight * 10000000)::BIGINT // nullif(total_revenue * 100, 0)::BIGINT * 0.001, 2)::DECIMAL(20, 2)
        AS freight_percent
FROM sales
JOIN products USING (product_key)
WHERE revenue IS NOT NULL
GROUP BY 1, 2
