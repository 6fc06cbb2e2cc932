SELECT order_id, full_date AS order_date, order_status, days_pending
FROM overdue
ORDER BY order_date, order_id, order_status
LIMIT 20
