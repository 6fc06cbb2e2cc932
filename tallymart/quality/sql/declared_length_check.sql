WITH declared(table_name, column_name, declared_length) AS (
    VALUES
        ('stg_orders', 'order_id', 50),
        ('stg_orders', 'customer_id', 50),
        ('stg_orders', 'order_status', 20),
        ('stg_items', 'product_id', 50),
        ('stg_customers', 'customer_id', 50),
        ('stg_customers', 'customer_unique_id', 50),
        ('stg_customers', 'customer_zip_code_prefix', 10),
        ('stg_customers', 'customer_city', 100),
        ('stg_customers', 'customer_state', 2),
        ('stg_products', 'product_id', 50),
        ('stg_products', 'product_category_name', 100),
        ('stg_translation', 'product_category_name_english', 100)
),
staged AS (
    SELECT 'stg_orders' AS table_name, COLUMNS(*)::TEXT FROM stg_orders
    UNION ALL BY NAME SELECT 'stg_items' AS table_name, COLUMNS(*)::TEXT FROM stg_items
    UNION ALL BY NAME SELECT 'stg_customers' AS table_name, COLUMNS(*)::TEXT FROM stg_customers
    UNION ALL BY NAME SELECT 'stg_products' AS table_name, COLUMNS(*)::TEXT FROM stg_products
    UNION ALL BY NAME SELECT 'stg_translation' AS table_name, COLUMNS(*)::TEXT FROM stg_translation
),
cells AS (UNPIVOT staged ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE value)
SELECT
    declared.*,
    count(*) FILTER (length(value) > declared_length) AS too_long_rows,
    max(length(value))::INT AS longest
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
