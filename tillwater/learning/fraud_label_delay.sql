WITH delays AS (
    SELECT transaction_id, CAST(
        date_diff('day', min(ingestion_timestamp), min(ingestion_timestamp) FILTER (is_fraud = 1)) AS INTEGER
    ) AS days_to_label
    FROM copies GROUP BY transaction_id
)
SELECT payment_method, days_to_label, count(*) AS frauds,
    sum(count(*)) OVER (PARTITION BY payment_method ORDER BY days_to_label)
        / sum(count(*)) OVER (PARTITION BY payment_method) AS cumulative_share
FROM payments JOIN delays USING (transaction_id)
WHERE is_fraud = 1
GROUP BY payment_method, days_to_label
