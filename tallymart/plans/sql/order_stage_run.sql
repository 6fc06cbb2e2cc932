WITH starts AS (
    SELECT *
    FROM (SELECT DISTINCT order_id, update_no, order_status, changed_at FROM order_updates WHERE order_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at, update_no)
    QUALIFY row_number() OVER in_order = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER in_order
),
stays AS (
    SELECT
        order_status,
        lead(order_status) OVER in_order AS next_status,
        (epoch_us(lead(changed_at) OVER in_order) - epoch_us(changed_at)) / 3600000000 AS hours
    FROM starts
    WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at, update_no)
)
SELECT
    order_status,
    next_status,
    hours IS NULL AS is_last,
    count(*) AS stays,
    avg(hours) AS avg_hours,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
    list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM stays
GROUP BY order_status, next_status, is_last
