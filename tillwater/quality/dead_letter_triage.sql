WITH examined AS (
    SELECT CAST(ingestion_timestamp AS DATE) AS ingestion_date, kafka_partition, kafka_offset,
        coalesce(transaction_id, customer_id, customer_name, customer_email, merchant_name, merchant_category,
            payment_method, status, failure_reason, timestamp, city, state, country, currency, device_type,
            ip_address) IS NULL AND amount IS NULL AND is_fraud IS NULL AS undecodable,
        [cause FOR cause IN [
            if(coalesce(transaction_id, '') = '', 'missing_transaction_id', NULL),
            if(coalesce(customer_id, '') = '', 'missing_customer_id', NULL),
            if(coalesce(timestamp, '') = '', 'missing_timestamp', NULL),
            if(amount IS NULL, 'missing_amount', NULL),
            if(amount <= 0, 'non_positive_amount', NULL)
        ] IF cause IS NOT NULL] AS causes
    FROM dead_letters
),
caused AS (
    SELECT *, unnest(CASE WHEN undecodable THEN ['undecodable'] WHEN causes = [] THEN ['other'] ELSE causes END)
        AS cause
    FROM examined
),
traffic AS (
    SELECT CAST(ingestion_timestamp AS DATE) AS ingestion_date,
        count(DISTINCT (kafka_partition, kafka_offset)) AS day_messages
    FROM (FROM dead_letters UNION ALL FROM lake_transactions)
    GROUP BY ALL
)
SELECT ingestion_date, cause, count(DISTINCT (kafka_partition, kafka_offset)) AS messages, day_messages,
    messages / day_messages AS share
FROM caused JOIN traffic USING (ingestion_date)
GROUP BY ingestion_date, cause, day_messages
