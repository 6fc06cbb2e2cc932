SELECT
    product_key,
    category_name,
    count(*) FILTER (full_date BETWEEN DATE '2018-04-24' AND DATE '2018-05-01') AS units_this_week,
    count(*) FILTER (full_date BETWEEN DATE '2018-04-16' AND DATE '2018-04-23') AS units_last_week,
    units_this_week - units_last_week AS units_gained
FROM sales
LEFT JOIN products USING (product_key)
WHERE product_key IS NOT NULL
GROUP BY 1, 2
HAVING units_gained > 0
ORDER BY units_gained DESC, product_key
LIMIT 10
