WITH items AS (
    SELECT
        order_id,
        price + freight_value AS revenue,
        (SELECT count(*) FROM stg_orders o WHERE o.order_id = i.order_id) AS order_rows,
        (SELECT count(order_purchase_timestamp) FROM stg_orders o WHERE o.order_id = i.order_id) AS matches
    FROM stg_items i
)
SELECT
    CASE
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN order_rows = 0 THEN 'unknown_order'
        WHEN matches = 0 THEN 'undated_order'
        WHEN matches = 1 THEN 'loaded_once'
        ELSE 'multiplied'
    END AS outcome,
    count(*) AS item_rows,
    count(*) - count(revenue) AS null_revenue_rows,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS item_revenue,
    sum(matches)::BIGINT AS fact_rows,
    coalesce(sum(revenue * matches), 0)::DECIMAL(20, 2) AS fact_revenue
FROM items
GROUP BY outcome
