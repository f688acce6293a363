SELECT kafka_partition, kafka_offset + 1 AS first_missing,
    lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_messages
FROM (FROM lake_transactions UNION ALL FROM dead_letters)
QUALIFY missing_messages > 0
