SELECT order_id, product_key, revenue, 1 AS quantity, customer_city
FROM sales
LEFT JOIN customers USING (customer_key)
WHERE full_date = DATE '2017-01-09'
