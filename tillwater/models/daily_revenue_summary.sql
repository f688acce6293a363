SELECT * EXCLUDE (origin) FROM daily_summaries WHERE origin = 'raw' ORDER BY transaction_date NULLS LAST
