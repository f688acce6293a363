WITH arrivals AS (
    SELECT DISTINCT transaction_id, arrival,
        CAST(CAST(ingestion_timestamp AS DATE) - transaction_date AS INTEGER) AS days_late,
        if(rank() OVER (PARTITION BY transaction_id ORDER BY arrival) = 1, 'first', 'later') AS copy_kind
    FROM copies
    WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT copy_kind, days_late, count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY copy_kind ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY copy_kind)
        AS cumulative_share
FROM arrivals
GROUP BY copy_kind, days_late
