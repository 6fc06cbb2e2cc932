WITH spells AS (
    SELECT min(order_purchase_timestamp)::DATE AS started, min(order_delivered_customer_date)::DATE AS ended
    FROM stg_orders
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY order_id
    HAVING ended IS NOT NULL OR bool_or(order_status IN ('processing', 'invoiced', 'shipped'))
),
calendar AS (SELECT unnest(generate_series(min(started), max(started), INTERVAL 1 DAY))::DATE AS full_date FROM spells)
SELECT full_date, count(started) AS open_orders, count(*) FILTER (full_date - started > 10) AS overdue_orders
FROM calendar
LEFT JOIN spells ON started <= full_date AND full_date < coalesce(ended, DATE 'infinity')
GROUP BY full_date
