SELECT transaction_id, status, sent_amount AS amount, partition_date,
    coalesce(partition_date <= (FROM watermark), false) AS is_late,
    ingestion_timestamp, kafka_partition, kafka_offset
FROM lake
WHERE ((FROM watermark) IS NULL OR partition_date >= (FROM watermark) - 3)
    AND NOT EXISTS (FROM raw_transactions AS stored WHERE stored.transaction_id = lake.transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival DESC) = 1
