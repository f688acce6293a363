WITH visits AS (
    SELECT merchant_name, customer_id, EXISTS (
        FROM timed_payments AS fraud
        WHERE fraud.customer_id = visit.customer_id AND fraud.is_fraud = 1
            AND fraud.transaction_timestamp > visit.transaction_timestamp
            AND fraud.transaction_timestamp <= visit.transaction_timestamp + INTERVAL 14 DAYS
    ) AS hit
    FROM timed_payments AS visit
    WHERE is_fraud = 0 AND merchant_name IS NOT NULL AND customer_id IS NOT NULL
),
merchants AS (
    SELECT merchant_name, count(DISTINCT customer_id) AS visitors,
        count(DISTINCT customer_id) FILTER (hit) AS victims
    FROM visits GROUP BY merchant_name
)
SELECT *, victims / visitors AS victim_rate,
    victim_rate / nullif(sum(victims) OVER () / sum(visitors) OVER (), 0) AS lift
FROM merchants
