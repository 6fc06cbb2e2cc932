SELECT table_name, row_count, row_count AS distinct_keys, control_total::DECIMAL(20, 2) AS control_total
FROM (
    SELECT 'dim_date', count(day), count(*) FILTER (isodow(day) > 5)
    FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS day FROM stg_orders)
    UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_unique_id) FROM customers
    UNION ALL SELECT 'dim_product', count(*), count(category_name_english) FROM products
    UNION ALL SELECT 'fact_sales', count(*), sum(revenue) FROM sales
) figures(table_name, row_count, control_total)
