WITH sold AS (
    SELECT
        row_number() OVER () AS sale_no,
        order_id,
        order_purchase_timestamp AS purchased_at,
        product_id,
        (price + freight_value)::DECIMAL(20, 2) AS revenue
    FROM stg_orders
    JOIN stg_items USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT
    order_id,
    purchased_at,
    product_id AS product_key,
    revenue,
    CASE WHEN received_at <= purchased_at THEN 'in_force' WHEN row_no IS NULL THEN 'unknown' ELSE 'arrived_later' END
        AS match_kind,
    row_no AS version_row_no,
    product_category_name AS category_name,
    product_weight_g AS weight_g
FROM sold
LEFT JOIN stg_products USING (product_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY sale_no
    ORDER BY if(received_at <= purchased_at, (received_at, row_no), NULL) DESC NULLS LAST, row_no
)
