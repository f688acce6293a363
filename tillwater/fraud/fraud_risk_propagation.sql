WITH RECURSIVE kept AS (SELECT * FROM payments WHERE customer_id IS NOT NULL AND merchant_name IS NOT NULL),
arcs (node_type, node_id, to_type, to_id, weight, frauds) AS (
    SELECT 'customer', customer_id, 'merchant', merchant_name, count(*), 0
    FROM kept GROUP BY customer_id, merchant_name
    UNION ALL
    SELECT 'merchant', merchant_name, 'customer', customer_id, count(*), count(*) FILTER (is_fraud = 1)
    FROM kept GROUP BY customer_id, merchant_name
),
-- Summed over the arcs into a node, seed_part is that node's seed.
shares AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY node_type, node_id) AS share,
        frauds / greatest(sum(frauds) OVER (), 1) AS seed_part
    FROM arcs
),
scores (iteration, node_type, node_id, score) AS (
    SELECT 0, to_type, to_id, sum(seed_part) FROM shares GROUP BY to_type, to_id
    UNION ALL
    SELECT iteration + 1, to_type, to_id, 0.15 * sum(seed_part) + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (node_type, node_id)
    WHERE iteration < 10
    GROUP BY iteration, to_type, to_id
)
SELECT node_type, node_id, score FROM scores WHERE iteration = 10
