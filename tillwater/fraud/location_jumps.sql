SELECT transaction_id, customer_id, state, country, lag(transaction_id) OVER in_order AS previous_id,
    lag(state) OVER in_order AS previous_state, lag(country) OVER in_order AS previous_country,
    date_diff('microseconds', lag(transaction_timestamp) OVER in_order, transaction_timestamp) / 1e6 AS gap_seconds
FROM timed_payments
WHERE customer_id || state || country IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id)
QUALIFY gap_seconds <= 3600 AND (state <> previous_state OR country <> previous_country)
