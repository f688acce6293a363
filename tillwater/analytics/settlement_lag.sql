WITH openings AS (
    SELECT * FROM copies WHERE transaction_id IS NOT NULL AND status = 'PENDING'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival) = 1
),
spells AS (
    SELECT openings.payment_method, closing.status,
        date_diff('microseconds', openings.ingestion_timestamp, closing.ingestion_timestamp) / 1e6 / 3600 AS hours
    FROM openings
    LEFT JOIN copies AS closing ON closing.transaction_id = openings.transaction_id
        AND closing.status IN ('SUCCESS', 'FAILED') AND closing.arrival > openings.arrival
    QUALIFY row_number() OVER (PARTITION BY openings.transaction_id ORDER BY closing.arrival) = 1
)
SELECT payment_method, count(*) AS opened, count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed, count(*) - count(status) AS unsettled,
    count(*) FILTER (hours <= 72) AS within_72h,
    list(hours ORDER BY hours NULLS LAST)[(count(hours) + 1) // 2] AS median_hours,
    list(hours ORDER BY hours NULLS LAST)[(count(hours) * 95 + 99) // 100] AS p95_hours
FROM spells
GROUP BY payment_method
