WITH RECURSIVE members AS (SELECT DISTINCT order_id, product_id FROM stg_items),
edges AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM members a
    JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY source, target
),
nodes AS (SELECT source AS product_key, count(*) AS neighbours, count(*) OVER () AS n FROM edges GROUP BY source),
ranks(iteration, product_key, n, score) AS (
    SELECT 0, product_key, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, target, n, 0.15 / n + 0.85 * sum(score * share)
    FROM ranks
    JOIN edges ON source = product_key
    WHERE iteration < 10
    GROUP BY iteration, target, n
)
SELECT product_key, neighbours, score FROM ranks JOIN nodes USING (product_key) WHERE iteration = 10
