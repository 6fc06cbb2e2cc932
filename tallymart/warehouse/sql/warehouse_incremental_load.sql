WITH arrivals(table_name, arrived) AS (
    SELECT 'dim_date', min(received_at) FROM stg_orders
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_purchase_timestamp::DATE
    UNION ALL
    SELECT 'dim_customer', min(received_at) FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'dim_product', min(received_at) FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id
    UNION ALL
    SELECT 'fact_sales', completed_at FROM sales
),
loaded AS (SELECT table_name, 2 + sign(arrived::DATE - DATE '2018-05-01') AS loaded_in FROM arrivals)
SELECT
    batch_no,
    table_name,
    count(*) FILTER (loaded_in = batch_no) AS rows_added,
    count(*) FILTER (loaded_in <= batch_no) AS rows_total
FROM (
    SELECT table_name, unnest([1, 2, 3]) AS batch_no
    FROM unnest(['dim_date', 'dim_customer', 'dim_product', 'fact_sales']) names(table_name)
)
LEFT JOIN loaded USING (table_name)
GROUP BY ALL
