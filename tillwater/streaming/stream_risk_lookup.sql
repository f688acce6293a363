WITH customers AS (
    SELECT customer_id, count(*) AS seen, bool_or(is_fraud = 1) AS defrauded FROM copies GROUP BY ALL
),
merchants AS (
    SELECT merchant_name, merchant_category,
        floor(count(*) FILTER (is_fraud = 1) * 10000 / count(*) + 0.5) / 100 AS merchant_fraud_rate
    FROM copies GROUP BY merchant_name, merchant_category
)
SELECT kafka_partition, kafka_offset, transaction_id, customer_id, coalesce(seen, 0) AS customer_transactions,
    coalesce(defrauded, false) AS has_fraud_history, merchant_fraud_rate
FROM valid_messages
LEFT JOIN customers USING (customer_id)
LEFT JOIN merchants USING (merchant_name, merchant_category)
