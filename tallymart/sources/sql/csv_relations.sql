-- The archived CSV records split into fields, and the kept ones as maps from column name to value.
csv_records AS (
    SELECT
        *,
        record_no = min(record_no) OVER (PARTITION BY folder, file_name) AS is_header,
        regexp_replace(if(is_header, regexp_replace(raw_text, '^\x{FEFF}', ''), raw_text), '\r$', '') AS line,
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) IF line <> ''
        ] AS fields
    FROM landing_records
    WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
),
csv_headers AS (
    SELECT
        folder,
        file_name,
        fields AS raw_names,
        [regexp_replace(trim(name), '[ .-]', '_', 'g') FOR name IN fields] AS names,
        len(names) > 0 AND list_unique([lower(name) FOR name IN names]) = len(names) AS usable
    FROM csv_records
    WHERE is_header
),
csv_bodies AS (
    SELECT *, len(fields) = len(names) AS fits
    FROM csv_records
    JOIN csv_headers USING (folder, file_name)
    WHERE NOT is_header
),
csv_values AS (
    SELECT folder, file_name, record_no, unnest(names) AS name, nullif(unnest(fields), '') AS value
    FROM csv_bodies
    WHERE usable AND fits
),
csv_rows AS (
    SELECT
        folder,
        file_name,
        record_no,
        map_from_entries(list((name, value))) AS texts,
        map_from_entries(list((name, TRY_CAST(value AS DECIMAL(10, 2))))
            FILTER (value SIMILAR TO '[+-]?\d+(\.\d+)?')) AS amounts,
        map_from_entries(list((name, TRY_CAST(value AS INT)))
            FILTER (value SIMILAR TO '[+-]?\d+(\.0+)?')) AS integers,
        map_from_entries(list((name, try_strptime(value, '%Y-%m-%d %H:%M:%S')))
            FILTER (value SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')) AS times
    FROM csv_values
    GROUP BY folder, file_name, record_no
),
csv_sales AS (
    SELECT
        o.texts['order_id'] AS order_id,
        o.texts['order_status'] AS order_status,
        o.times['order_purchase_timestamp']::DATE AS full_date,
        i.texts['product_id'] AS product_key,
        o.texts['customer_id'] AS customer_key,
        (i.amounts['price'] + i.amounts['freight_value'])::DECIMAL(10, 2) AS revenue
    FROM csv_rows o
    JOIN csv_rows i ON o.texts['order_id'] = i.texts['order_id']
    WHERE o.file_name = 'orders.csv' AND i.file_name = 'order_items.csv' AND full_date IS NOT NULL
)
