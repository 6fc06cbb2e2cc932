SELECT * EXCLUDE (received_at), 'kept' AS action
FROM stg_orders
ANTI JOIN latest_updates USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY received_at DESC, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date
)
UNION ALL
SELECT
    * EXCLUDE (update_no, changed_at, received_at),
    if(order_id IN (SELECT order_id FROM stg_orders), 'updated', 'inserted')
FROM latest_updates
