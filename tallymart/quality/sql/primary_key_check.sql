WITH keyed(table_name, key_value, content) AS (
    SELECT 'stg_orders', order_id, to_json(t) FROM (SELECT * EXCLUDE (received_at) FROM stg_orders) t
    UNION ALL
    SELECT 'stg_customers', customer_id, to_json(t) FROM (SELECT * EXCLUDE (row_no, received_at) FROM stg_customers) t
    UNION ALL
    SELECT 'stg_products', product_id, to_json(t) FROM (SELECT * EXCLUDE (row_no, received_at) FROM stg_products) t
    UNION ALL
    SELECT 'stg_sellers', seller_id, to_json(t) FROM (SELECT * EXCLUDE (row_no) FROM stg_sellers) t
)
SELECT
    table_name,
    key_value,
    if(key_value IS NULL, 'null_key', 'repeated_key') AS problem,
    count(*) AS row_count,
    count(DISTINCT content) AS variant_count
FROM keyed
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
