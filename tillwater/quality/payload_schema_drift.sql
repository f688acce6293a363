WITH declared AS (
    SELECT unnest(['transaction_id', 'customer_id', 'customer_name', 'customer_email', 'merchant_name',
        'merchant_category', 'amount', 'payment_method', 'status', 'failure_reason', 'timestamp', 'city', 'state',
        'country', 'currency', 'device_type', 'ip_address', 'is_fraud']) AS field_name
),
expected AS (
    SELECT *, json_type(body, '$.' || field_name) AS sent_as
    FROM (SELECT *, unnest((SELECT list(field_name) FROM declared)) AS field_name FROM payload_objects)
    WHERE body IS NOT NULL
),
issues (issue, field_name, kafka_timestamp) AS (
    SELECT 'not_object', NULL, kafka_timestamp FROM payload_objects WHERE body IS NULL
    UNION ALL
    SELECT 'unknown_key', field_name, kafka_timestamp
    FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS field_name FROM payload_objects)
    ANTI JOIN declared USING (field_name)
    UNION ALL
    SELECT 'missing_key', field_name, kafka_timestamp FROM expected WHERE sent_as IS NULL
    UNION ALL
    SELECT 'wrong_type', field_name, kafka_timestamp FROM expected
    WHERE sent_as <> 'NULL' AND NOT CASE field_name
        WHEN 'amount' THEN sent_as IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        WHEN 'is_fraud' THEN sent_as IN ('BIGINT', 'UBIGINT')
        ELSE sent_as = 'VARCHAR' END
)
SELECT issue, field_name, count(*) AS messages, min(kafka_timestamp) AS first_seen,
    max(kafka_timestamp) AS last_seen
FROM issues
GROUP BY ALL
