WITH examined AS (
    SELECT kafka_partition, kafka_offset, transaction_id, payload, trim(body ->> 'amount', ' ') AS amount_text,
        transaction_id <> '' AND customer_id <> '' AND timestamp <> ''
            AND json_type(body, '$.amount') = 'VARCHAR'
            AND regexp_full_match(amount_text, '[0-9]+(\.[0-9]+)?')
            AND try_cast(amount_text AS DOUBLE) > 0 AS repairable
    FROM messages JOIN payload_objects USING (kafka_partition, kafka_offset)
    WHERE NOT is_valid
)
SELECT kafka_partition, kafka_offset, transaction_id, if(repairable, 'repaired', 'quarantined') AS outcome,
    if(repairable, try_cast(amount_text AS DOUBLE), NULL) AS amount, payload
FROM examined
