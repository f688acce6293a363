WITH marked AS (
    SELECT *, coalesce(transaction_timestamp > lag(transaction_timestamp) OVER (
        PARTITION BY customer_id ORDER BY transaction_timestamp
    ) + INTERVAL 30 MINUTES, true) AS starts
    FROM timely_messages
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp) AS session_no
    FROM marked
)
SELECT customer_id, min(transaction_timestamp) AS session_start, max(transaction_timestamp) AS session_end,
    count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT transaction_id) FILTER (status = 'FAILED') AS failed_transactions,
    bool_or(is_successful) AS has_success
FROM numbered
GROUP BY customer_id, session_no
