WITH weeks(week_mode, year, week_no, order_id, revenue) AS (
    SELECT 'monday', year, strftime(full_date, '%W')::INT, order_id, revenue FROM sales
    UNION ALL
    SELECT 'iso', isoyear(full_date)::INT, week(full_date)::INT, order_id, revenue FROM sales
    UNION ALL
    SELECT
        'four_day',
        year,
        CASE sign(isoyear(full_date) - year) WHEN -1 THEN 0 WHEN 1 THEN 53 ELSE week(full_date) END::INT,
        order_id,
        revenue
    FROM sales
)
SELECT week_mode, year, week_no, sum(revenue)::DECIMAL(20, 2) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM weeks
GROUP BY ALL
