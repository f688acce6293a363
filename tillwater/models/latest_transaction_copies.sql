SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM raw_transactions
WHERE is_valid AND transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_timestamp DESC, kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
) = 1
