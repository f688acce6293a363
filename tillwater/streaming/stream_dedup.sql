SELECT DISTINCT decoded.* EXCLUDE (kafka_timestamp, kafka_offset, kafka_partition)
FROM decoded SEMI JOIN valid_messages USING (kafka_partition, kafka_offset)
