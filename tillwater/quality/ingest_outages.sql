WITH batches AS (
    SELECT ingestion_timestamp AS gap_end, count(DISTINCT (kafka_partition, kafka_offset)) AS backlog_messages
    FROM (FROM raw_transactions UNION ALL FROM lake_transactions UNION ALL FROM dead_letters)
    GROUP BY ALL
)
SELECT lag(gap_end) OVER (ORDER BY gap_end) AS gap_start, gap_end,
    date_diff('microseconds', gap_start, gap_end) / 1e6 AS gap_seconds, backlog_messages
FROM batches
QUALIFY gap_seconds > 7200
