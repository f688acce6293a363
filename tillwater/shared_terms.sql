-- Terms that the SQL definitions of the queries share, in DuckDB's dialect.
WITH payload_objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM payment_messages
),
decoded AS (
    SELECT body ->> 'transaction_id' AS transaction_id, body ->> 'customer_id' AS customer_id,
        body ->> 'customer_name' AS customer_name, body ->> 'customer_email' AS customer_email,
        body ->> 'merchant_name' AS merchant_name, body ->> 'merchant_category' AS merchant_category,
        CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'amount' AS DOUBLE) END AS amount,
        body ->> 'payment_method' AS payment_method, body ->> 'status' AS status,
        body ->> 'failure_reason' AS failure_reason, body ->> 'timestamp' AS timestamp,
        body ->> 'city' AS city, body ->> 'state' AS state, body ->> 'country' AS country,
        body ->> 'currency' AS currency, body ->> 'device_type' AS device_type,
        body ->> 'ip_address' AS ip_address,
        CASE WHEN json_type(body, '$.is_fraud') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'is_fraud' AS INTEGER) END AS is_fraud,
        kafka_timestamp, kafka_offset, kafka_partition
    FROM payload_objects
),
-- Every source of payment rows under one set of columns, told apart by origin.
pooled AS NOT MATERIALIZED (
    SELECT 'raw' AS origin, * FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'lake' AS origin, * FROM lake_transactions
    UNION ALL BY NAME
    SELECT 'topic' AS origin, *, kafka_timestamp AS ingestion_timestamp,
        coalesce(transaction_id <> '' AND customer_id <> '' AND timestamp <> '' AND amount > 0, false) AS is_valid
    FROM decoded
),
typed AS NOT MATERIALIZED (
    SELECT * EXCLUDE (amount),
        pooled.amount AS sent_amount,
        try_cast(CAST(pooled.amount AS VARCHAR) AS DECIMAL(10, 2)) AS amount,
        CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND timestamp >= '0001' THEN try_cast(timestamp AS TIMESTAMP) END AS transaction_timestamp,
        coalesce(status = 'SUCCESS', false) AS is_successful,
        CASE WHEN pooled.amount < 100 THEN 'small' WHEN pooled.amount <= 1000 THEN 'medium' ELSE 'large'
            END AS transaction_size,
        md5(merchant_name || '-' || merchant_category) AS merchant_id,
        CAST(hour(transaction_timestamp) AS INTEGER) AS transaction_hour,
        CAST(dayofweek(transaction_timestamp) AS INTEGER) AS day_of_week,
        CAST(transaction_timestamp AS DATE) AS transaction_date,
        CASE WHEN transaction_hour >= 18 THEN 'evening' WHEN transaction_hour >= 12 THEN 'afternoon'
            WHEN transaction_hour >= 6 THEN 'morning' ELSE 'night' END AS time_of_day,
        try_cast(year || '-' || month || '-' || day AS DATE) AS partition_date,
        {'ingested': ingestion_timestamp, 'sent': kafka_timestamp, 'partition': kafka_partition,
            'offset': kafka_offset} AS arrival
    FROM pooled
),
-- Valid raw rows, every copy included.
copies AS (SELECT * FROM typed WHERE origin = 'raw' AND is_valid),
-- Each transaction's latest valid raw row.
payments AS (
    SELECT * FROM copies WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival DESC) = 1
),
timed_payments AS (SELECT * FROM payments WHERE transaction_timestamp IS NOT NULL),
lake AS (SELECT * FROM typed WHERE origin = 'lake'),
messages AS (SELECT * FROM typed WHERE origin = 'topic'),
valid_messages AS (SELECT * FROM messages WHERE is_valid),
timely_messages AS (
    SELECT * FROM valid_messages WHERE transaction_timestamp >= kafka_timestamp - INTERVAL 72 HOURS
),
loads AS (
    SELECT id, rows_loaded,
        try_cast(last_loaded_year || '-' || last_loaded_month || '-' || last_loaded_day AS DATE) AS loaded_through
    FROM load_audit
    WHERE table_name = 'raw_transactions' AND status = 'SUCCESS' AND loaded_through IS NOT NULL
),
-- Exactly one row, null if nothing was ever loaded.
watermark AS (SELECT arg_max(loaded_through, id) AS loaded_through FROM loads),
-- The lake rows that the next load appends.
next_load AS (
    SELECT * FROM lake_transactions
    WHERE (FROM watermark) IS NULL OR try_cast(year || '-' || month || '-' || day AS DATE) > (FROM watermark)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingestion_timestamp DESC, kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
    ) = 1
),
-- The daily summary of the raw table, and that of a warehouse loaded from the topic alone.
daily_summaries AS NOT MATERIALIZED (
    SELECT origin, transaction_date, count(*) AS total_transactions,
        count(DISTINCT customer_id) AS unique_customers,
        count(DISTINCT merchant_name || '-' || merchant_category) AS unique_merchants,
        CAST(sum(amount) AS DECIMAL(20, 2)) AS total_revenue,
        CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_amount,
        min(amount) AS min_transaction_amount, max(amount) AS max_transaction_amount,
        count(*) FILTER (is_successful) AS successful_transactions,
        count(*) FILTER (NOT is_successful) AS failed_transactions,
        floor(successful_transactions * 10000 / count(*) + 0.5) / 100 AS success_rate,
        count(*) FILTER (is_fraud = 1) AS fraud_transactions,
        CAST(sum(if(is_fraud = 1, amount, 0)) AS DECIMAL(20, 2)) AS fraud_amount,
        floor(fraud_transactions * 10000 / count(*) + 0.5) / 100 AS fraud_rate,
        count(*) FILTER (payment_method = 'UPI') AS upi_count,
        count(*) FILTER (payment_method = 'Card') AS card_count,
        count(*) FILTER (payment_method = 'NetBanking') AS netbanking_count,
        count(*) FILTER (payment_method = 'Wallet') AS wallet_count
    FROM (
        FROM copies
        UNION ALL
        (FROM valid_messages QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival DESC) = 1)
    )
    GROUP BY origin, transaction_date
),
-- Pairs of customers who share an e-mail or an address that at most ten customers use.
customer_links AS (
    WITH uses AS (
        SELECT customer_id, 'email' AS kind, lower(trim(customer_email, ' ')) AS identifier FROM copies
        UNION
        SELECT customer_id, 'address', ip_address FROM copies
    ),
    rare AS (
        SELECT * FROM uses WHERE customer_id IS NOT NULL AND identifier <> ''
        QUALIFY count(*) OVER (PARTITION BY kind, identifier) <= 10
    )
    SELECT DISTINCT one.customer_id, other.customer_id AS neighbour
    FROM rare AS one JOIN rare AS other USING (kind, identifier)
)
