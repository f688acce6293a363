SELECT transaction_id, lag(transaction_id) OVER purchase AS previous_id, customer_id, merchant_name, currency,
    amount, transaction_timestamp AS charged_at,
    date_diff('microseconds', lag(transaction_timestamp) OVER purchase, transaction_timestamp) / 1e6 AS gap_seconds
FROM timed_payments
WHERE is_successful AND customer_id || merchant_name || currency || amount IS NOT NULL
WINDOW purchase AS (
    PARTITION BY customer_id, merchant_name, currency, amount ORDER BY transaction_timestamp, transaction_id
)
QUALIFY gap_seconds <= 60
