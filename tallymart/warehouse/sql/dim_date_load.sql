SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    full_date,
    year(full_date)::INT AS year,
    'Q' || quarter(full_date) AS quarter,
    month(full_date)::INT AS month,
    monthname(full_date) AS month_name,
    day(full_date)::INT AS day,
    strftime(full_date, '%W')::INT AS week_no,
    strftime(full_date, '%Y%m') AS yyyymm,
    true AS mtd_flag,
    dayname(full_date) AS day_of_week,
    isodow(full_date) > 5 AS is_weekend
FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS full_date FROM stg_orders)
WHERE full_date IS NOT NULL
