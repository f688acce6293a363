WITH RECURSIVE nearest (customer_id, hops, nearest_fraud_customer) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM copies WHERE customer_id IS NOT NULL AND is_fraud = 1
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_fraud_customer)
    FROM nearest JOIN customer_links USING (customer_id)
    WHERE neighbour NOT IN (SELECT customer_id FROM recurring.nearest)
    GROUP BY neighbour
)
SELECT *
FROM (SELECT DISTINCT customer_id FROM copies WHERE customer_id IS NOT NULL)
LEFT JOIN nearest USING (customer_id)
