WITH RECURSIVE customers AS (
    SELECT customer_id, bool_or(is_fraud = 1) AS has_fraud FROM copies WHERE customer_id IS NOT NULL GROUP BY ALL
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT reach.customer_id, neighbour FROM reach JOIN customer_links ON customer_links.customer_id = reached
),
members AS (SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY ALL)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(*) FILTER (has_fraud) OVER (PARTITION BY group_id) AS fraud_customers
FROM members JOIN customers USING (customer_id)
