WITH judged_customers AS (
    SELECT
        customer_key,
        CASE
            WHEN length(customer_key) > 50 OR length(customer_unique_id) > 50 OR length(customer_zip_code_prefix) > 10
                OR length(customer_city) > 100 OR length(customer_state) > 2 THEN 'too_large'
            ELSE 'stored'
        END AS outcome
    FROM customers
),
judged_products AS (
    SELECT
        product_key,
        CASE
            WHEN length(product_key) > 50 OR length(category_name) > 100 OR length(category_name_english) > 100
                THEN 'too_large'
            ELSE 'stored'
        END AS outcome
    FROM products
)
SELECT
    'fact_sales' AS table_name,
    order_id,
    product_id AS product_key,
    customer_id AS customer_key,
    (price + freight_value)::DECIMAL(20, 2) AS revenue,
    CASE
        WHEN abs(revenue) >= 100000000 OR length(order_status) > 20
            OR greatest(length(order_id), length(product_id), length(customer_id)) > 50 THEN 'too_large'
        WHEN product_id IS NOT NULL AND p.outcome IS DISTINCT FROM 'stored' THEN 'no_product'
        WHEN customer_id IS NOT NULL AND c.outcome IS DISTINCT FROM 'stored' THEN 'no_customer'
        ELSE 'stored'
    END AS outcome
FROM stg_orders
JOIN stg_items USING (order_id)
LEFT JOIN judged_products p ON p.product_key = product_id
LEFT JOIN judged_customers c ON c.customer_key = customer_id
WHERE order_purchase_timestamp IS NOT NULL
UNION ALL BY NAME
SELECT 'dim_customer' AS table_name, * FROM judged_customers
UNION ALL BY NAME
SELECT 'dim_product' AS table_name, * FROM judged_products
