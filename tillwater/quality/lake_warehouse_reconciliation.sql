SELECT kafka_partition, kafka_offset, transaction_id, partition_date,
    CASE WHEN partition_date IS NULL THEN 'undated' WHEN partition_date <= (FROM watermark) THEN 'skipped'
        ELSE 'waiting' END AS reason,
    EXISTS (FROM raw_transactions AS stored WHERE stored.transaction_id = lake.transaction_id) AS id_in_warehouse
FROM lake ANTI JOIN raw_transactions USING (kafka_partition, kafka_offset)
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY ingestion_timestamp DESC) = 1
