WITH pairs AS (
    SELECT this.transaction_id, this.customer_id, this.transaction_timestamp, past.merchant_name,
        if(past.currency IS NOT DISTINCT FROM this.currency, past.amount, NULL) AS amount,
        date_diff('microseconds', past.transaction_timestamp, this.transaction_timestamp) / 1e6 AS age
    FROM timed_payments AS this
    LEFT JOIN timed_payments AS past
        ON past.customer_id = this.customer_id AND past.transaction_timestamp < this.transaction_timestamp
    WHERE this.customer_id IS NOT NULL
)
SELECT transaction_id, customer_id, transaction_timestamp, count(*) FILTER (age <= 3600) AS count_1h,
    count(*) FILTER (age <= 24 * 3600) AS count_24h,
    CAST(coalesce(sum(amount) FILTER (age <= 24 * 3600), 0) AS DECIMAL(20, 2)) AS amount_24h,
    count(DISTINCT merchant_name) FILTER (age <= 168 * 3600) AS merchants_7d, min(age) AS seconds_since_previous
FROM pairs
GROUP BY transaction_id, customer_id, transaction_timestamp
