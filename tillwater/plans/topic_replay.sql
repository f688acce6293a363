WITH restarts AS (
    SELECT kafka_partition, min(kafka_offset) AS first_offset
    FROM payment_messages WHERE kafka_timestamp >= DATE '2025-01-10' GROUP BY ALL
)
SELECT kafka_partition, kafka_offset, transaction_id, sent_amount AS amount, transaction_date AS partition_date,
    if(kafka_offset >= first_offset, '1.1', '1.0') AS processing_version
FROM valid_messages LEFT JOIN restarts USING (kafka_partition)
