SELECT * EXCLUDE (origin), EXISTS (
    FROM copies
    WHERE ingestion_timestamp >= DATE '2024-12-29'
        AND copies.transaction_date IS NOT DISTINCT FROM daily_summaries.transaction_date
) AS refreshed
FROM daily_summaries
WHERE origin = 'raw'
