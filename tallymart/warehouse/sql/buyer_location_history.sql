WITH moves AS (
    SELECT *, [customer_zip_code_prefix, customer_city, customer_state] AS address
    FROM stg_customers
    WHERE customer_unique_id IS NOT NULL
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_unique_id ORDER BY received_at, row_no)
)
SELECT
    customer_unique_id,
    (row_number() OVER history)::INT AS version_no,
    customer_zip_code_prefix,
    customer_city,
    customer_state,
    received_at AS valid_from,
    lead(received_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY received_at, row_no)
