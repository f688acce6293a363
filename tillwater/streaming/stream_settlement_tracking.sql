WITH opened AS (
    SELECT transaction_id, min(kafka_timestamp) AS pending_at, pending_at + INTERVAL 72 HOURS AS deadline
    FROM valid_messages WHERE status = 'PENDING' GROUP BY transaction_id
)
SELECT opened.transaction_id, pending_at, kafka_timestamp AS settled_at,
    coalesce(status, if((SELECT max(kafka_timestamp) FROM valid_messages) > deadline, 'OVERDUE', 'OPEN')) AS outcome
FROM opened
LEFT JOIN valid_messages AS settlement ON settlement.transaction_id = opened.transaction_id
    AND status IN ('SUCCESS', 'FAILED') AND kafka_timestamp BETWEEN pending_at AND deadline
QUALIFY row_number() OVER (PARTITION BY opened.transaction_id ORDER BY arrival) = 1
