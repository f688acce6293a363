SELECT transaction_id, count(*) AS copies, count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
    count(DISTINCT (customer_id, customer_name, customer_email, merchant_name, merchant_category, amount,
        payment_method, status, failure_reason, timestamp, city, state, country, currency, device_type,
        ip_address, is_fraud)) AS variants,
    CASE WHEN variants > 1 THEN 'updated' WHEN messages > 1 THEN 'resent' ELSE 'reloaded' END AS cause,
    min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM raw_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
