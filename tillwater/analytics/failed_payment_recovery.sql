SELECT failure.transaction_id, failure.customer_id, failure.merchant_name, failure.currency, failure.amount,
    failure.transaction_timestamp AS failed_at, retry.transaction_id AS retry_id,
    date_diff('microseconds', failure.transaction_timestamp, retry.transaction_timestamp) / 1e6 AS retry_seconds
FROM timed_payments AS failure
LEFT JOIN timed_payments AS retry ON retry.is_successful
    AND retry.customer_id = failure.customer_id AND retry.merchant_name = failure.merchant_name
    AND retry.currency = failure.currency AND retry.amount = failure.amount
    AND retry.transaction_timestamp > failure.transaction_timestamp
    AND retry.transaction_timestamp <= failure.transaction_timestamp + INTERVAL 600 SECONDS
WHERE failure.status = 'FAILED'
QUALIFY row_number() OVER (
    PARTITION BY failure.transaction_id ORDER BY retry.transaction_timestamp, retry.transaction_id
) = 1
