SELECT seller_city, seller_state, count(*) AS seller_count
FROM stg_sellers
GROUP BY ALL
ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST
LIMIT 5
