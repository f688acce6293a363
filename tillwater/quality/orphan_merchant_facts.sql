SELECT transaction_id, merchant_id, merchant_name, merchant_category, ingestion_timestamp
FROM payments
ANTI JOIN (SELECT merchant_id FROM copies WHERE ingestion_timestamp < DATE '2024-12-23') USING (merchant_id)
WHERE merchant_id IS NOT NULL
