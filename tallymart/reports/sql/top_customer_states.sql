SELECT customer_state, count(*) AS customer_count
FROM stg_customers
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
