SELECT
    customer_id AS customer_key,
    customer_unique_id,
    customer_zip_code_prefix,
    customer_city,
    customer_state,
    if(received_at < TIMESTAMP '2018-05-01', 'stored', 'inserted') AS origin
FROM stg_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY origin DESC, row_no) = 1
