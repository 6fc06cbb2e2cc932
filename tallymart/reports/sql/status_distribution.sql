SELECT order_status, count(DISTINCT order_id) AS count FROM this_week GROUP BY ALL
