-- DuckDB divides decimals as floats, so the percentage is cut to three places in integers and then rounded.
WITH months AS (SELECT year, month, quarter, sum(revenue)::DECIMAL(20, 2) AS revenue_this_year FROM sales GROUP BY ALL),
compared AS (
    SELECT *, (SELECT revenue_this_year FROM months WHERE year = m.year - 1 AND month = m.month) AS revenue_last_year
    FROM months m
)
SELECT
    *,
    round(
        ((revenue_this_year - revenue_last_year) * 10000000)::BIGINT
        // nullif(revenue_last_year * 100, 0)::BIGINT * 0.001,
        2
    ) || '%' AS yoy_growth_percent
FROM compared
ORDER BY ALL
