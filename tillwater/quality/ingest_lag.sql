WITH first_ingested AS (
    SELECT min(ingestion_timestamp) AS batch,
        date_diff('microseconds', min(kafka_timestamp), batch) AS waited,
        count(*) OVER (PARTITION BY batch) AS batch_size
    FROM (FROM raw_transactions UNION ALL FROM lake_transactions UNION ALL FROM dead_letters)
    GROUP BY kafka_partition, kafka_offset
)
SELECT date_trunc('hour', batch) AS hour_start, count(*) AS messages, max(batch_size) AS largest_batch,
    avg(waited) / 1e6 AS avg_wait_seconds, max(waited) / 1e6 AS max_wait_seconds,
    largest_batch > 10000 OR max_wait_seconds > 300 AS fell_behind
FROM first_ingested
GROUP BY hour_start
