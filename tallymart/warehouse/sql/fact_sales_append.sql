SELECT
    if(completed_at < TIMESTAMP '2018-05-01', 1, 2) AS load_no,
    count(*) AS row_count,
    min(fact_id) AS first_fact_id,
    max(fact_id) AS last_fact_id,
    count(DISTINCT fact_id) AS distinct_fact_ids,
    count(delivered_date) AS delivered_rows,
    sum(unit_price)::DECIMAL(20, 2) AS total_sales_amount,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM (SELECT *, row_number() OVER (ORDER BY completed_at) AS fact_id FROM sales)
GROUP BY ALL
