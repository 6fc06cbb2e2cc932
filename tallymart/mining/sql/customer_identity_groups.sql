WITH RECURSIVE seen AS (
    SELECT DISTINCT customer_id, customer_unique_id AS buyer FROM stg_customers WHERE customer_id IS NOT NULL
),
links AS (SELECT DISTINCT a.buyer AS here, b.buyer AS there FROM seen a JOIN seen b USING (customer_id)),
reach(buyer, reached) AS (
    SELECT buyer, buyer FROM seen
    UNION
    SELECT buyer, there FROM reach JOIN links ON here = reached
),
members AS (
    SELECT customer_id, min(reached) AS component, count(DISTINCT reached) AS buyer_ids
    FROM seen
    LEFT JOIN reach USING (buyer)
    GROUP BY customer_id
)
SELECT customer_id, min(customer_id) OVER one_group AS group_id, count(*) OVER one_group AS group_size, buyer_ids
FROM members
WINDOW one_group AS (PARTITION BY component, if(component IS NULL, customer_id, NULL))
