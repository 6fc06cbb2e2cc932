WITH used(relationship, value, known) AS (
    SELECT 'date_key', date_key::TEXT, full_date IN (SELECT order_purchase_timestamp::DATE FROM stg_orders) FROM sales
    UNION ALL SELECT 'product_key', product_key, product_key IN (SELECT product_key FROM products) FROM sales
    UNION ALL SELECT 'customer_key', customer_key, customer_key IN (SELECT customer_key FROM customers) FROM sales
)
SELECT
    relationship,
    count(used.relationship) AS fact_rows,
    fact_rows - count(value) AS null_rows,
    count(value) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT known) AS orphan_keys
FROM unnest(['date_key', 'product_key', 'customer_key']) checked(relationship)
LEFT JOIN used USING (relationship)
GROUP BY relationship
