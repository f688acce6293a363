SELECT * EXCLUDE (origin) FROM daily_summaries WHERE origin = 'topic' ORDER BY transaction_date NULLS LAST
