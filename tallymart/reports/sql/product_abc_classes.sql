WITH ranked AS (
    SELECT
        product_key,
        sum(revenue)::DECIMAL(20, 2) AS total_revenue,
        row_number() OVER ranking AS position,
        sum(total_revenue) OVER ranking AS so_far,
        sum(total_revenue) OVER () AS grand_total
    FROM sales
    WHERE product_key IS NOT NULL
    GROUP BY product_key
    HAVING total_revenue > 0
    WINDOW ranking AS (ORDER BY total_revenue DESC, product_key)
)
SELECT
    product_key,
    total_revenue,
    position,
    so_far / grand_total AS cumulative_share,
    CASE
        WHEN so_far - total_revenue < 0.80 * grand_total THEN 'A'
        WHEN so_far - total_revenue < 0.95 * grand_total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
