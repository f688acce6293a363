WITH steps AS (
    SELECT transaction_id, lag(status) OVER in_order AS from_status, status AS to_status,
        date_diff('microseconds', lag(ingestion_timestamp) OVER in_order, ingestion_timestamp) AS waited
    FROM copies
    WHERE transaction_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY arrival)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT transaction_id) AS transactions,
    sum(waited) / 1e6 / count(*) AS avg_seconds
FROM steps
WHERE waited IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
