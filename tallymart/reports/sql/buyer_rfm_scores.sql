SELECT
    customer_unique_id,
    (DATE '2018-05-01' - max(full_date))::INT AS recency_days,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyer_sales
WHERE full_date <= DATE '2018-05-01'
GROUP BY customer_unique_id
