WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, transaction_timestamp) - to_minutes(unnest([0, 5])) AS window_start
    FROM timely_messages
)
SELECT customer_id, window_start, count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT merchant_name) AS merchants
FROM windowed
GROUP BY customer_id, window_start
HAVING transactions >= 5
