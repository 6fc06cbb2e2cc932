WITH versions AS (
    SELECT
        customer_id AS customer_key,
        arg_min(attributes, row_no) FILTER (received_at < DATE '2018-05-01') AS stored,
        arg_max(attributes, row_no) FILTER (received_at >= DATE '2018-05-01') AS incoming
    FROM (
        SELECT *, struct_pack(customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) AS attributes
        FROM stg_customers
    )
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    customer_key,
    unnest(coalesce(incoming, stored)),
    CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN coalesce(incoming, stored) IS DISTINCT FROM stored THEN 'updated'
        ELSE 'kept'
    END AS action
FROM versions
