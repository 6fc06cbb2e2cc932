SELECT folder, file_name, record_no, name AS column_name, value
FROM csv_values
JOIN csv_rows USING (folder, file_name, record_no)
WHERE value IS NOT NULL AND CASE
    WHEN file_name = 'orders.csv' AND name IN ('order_purchase_timestamp', 'order_delivered_customer_date')
        THEN times[name] IS NULL
    WHEN file_name = 'order_items.csv' AND name IN ('price', 'freight_value') THEN amounts[name] IS NULL
    WHEN file_name = 'order_items.csv' AND name = 'item_no' THEN integers[name] IS NULL
    WHEN file_name = 'products.csv' AND name SIMILAR TO 'product_(weight_g|length_cm|height_cm|width_cm)'
        THEN integers[name] IS NULL
END
