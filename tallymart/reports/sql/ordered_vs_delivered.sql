WITH events AS (
    SELECT full_date, true AS is_order, order_id, revenue FROM sales
    UNION ALL
    SELECT delivered_date, false, order_id, revenue FROM sales WHERE delivered_date IS NOT NULL
)
SELECT
    full_date,
    count(DISTINCT order_id) FILTER (is_order) AS ordered_orders,
    coalesce(sum(revenue) FILTER (is_order), 0)::DECIMAL(20, 2) AS ordered_revenue,
    count(DISTINCT order_id) FILTER (NOT is_order) AS delivered_orders,
    coalesce(sum(revenue) FILTER (NOT is_order), 0)::DECIMAL(20, 2) AS delivered_revenue,
    EXISTS (FROM stg_orders WHERE order_purchase_timestamp::DATE = full_date) AS in_dim_date
FROM events
GROUP BY full_date
