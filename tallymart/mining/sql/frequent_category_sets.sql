WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category_name
    FROM stg_items
    JOIN products ON product_id = product_key
    WHERE order_id IS NOT NULL AND category_name IS NOT NULL
),
contained(order_id, categories, baskets) AS (
    SELECT order_id, [category_name], count(DISTINCT order_id) OVER () FROM members
    UNION ALL
    SELECT order_id, list_append(categories, category_name), baskets
    FROM contained
    JOIN members USING (order_id)
    WHERE category_name > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category_name) >= greatest(5, 0.001 * baskets)
)
SELECT categories, len(categories)::INT AS set_size, count(*) AS basket_count, count(*) / baskets AS support
FROM contained
WHERE len(categories) > 1
GROUP BY categories, baskets
