-- Sales, and the first row met of every customer, product and seller.
sales AS (
    SELECT
        order_id,
        order_status,
        customer_id AS customer_key,
        product_id AS product_key,
        seller_id,
        order_purchase_timestamp::DATE AS full_date,
        order_delivered_customer_date::DATE AS delivered_date,
        strftime(full_date, '%Y%m%d')::INT AS date_key,
        strftime(delivered_date, '%Y%m%d')::INT AS delivered_date_key,
        year(full_date)::INT AS year,
        'Q' || quarter(full_date) AS quarter,
        month(full_date)::INT AS month,
        price AS unit_price,
        freight_value,
        (price + freight_value)::DECIMAL(10, 2) AS revenue,
        stg_orders.received_at AS order_received_at,
        stg_items.received_at AS item_received_at,
        greatest(order_received_at, item_received_at) AS completed_at
    FROM stg_orders
    JOIN stg_items USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
),
this_week AS (
    SELECT * FROM sales WHERE full_date BETWEEN DATE '2018-04-24' AND DATE '2018-05-01'
),
overdue AS (
    SELECT *, (DATE '2018-05-01' - full_date)::INT AS days_pending
    FROM sales
    WHERE order_status IN ('processing', 'invoiced', 'shipped') AND days_pending > 10
),
customers AS (
    SELECT DISTINCT ON (customer_id)
        customer_id AS customer_key, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM stg_customers
    WHERE customer_id IS NOT NULL
    ORDER BY row_no
),
products AS (
    SELECT DISTINCT ON (product_id)
        product_id AS product_key,
        product_category_name AS category_name,
        product_category_name_english AS category_name_english,
        product_weight_g AS weight_g,
        product_length_cm AS length_cm,
        product_height_cm AS height_cm,
        product_width_cm AS width_cm
    FROM stg_products
    LEFT JOIN stg_translation USING (product_category_name)
    WHERE product_id IS NOT NULL
    ORDER BY row_no
),
sellers AS (
    SELECT DISTINCT ON (seller_id) seller_id, seller_city, seller_state FROM stg_sellers ORDER BY row_no
),
buyer_sales AS (
    SELECT * FROM sales JOIN customers USING (customer_key) WHERE customer_unique_id IS NOT NULL
),
latest_updates AS (
    SELECT DISTINCT ON (order_id) *
    FROM order_updates
    WHERE order_id IS NOT NULL
    ORDER BY changed_at DESC, update_no DESC
)
