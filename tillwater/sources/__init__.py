"""Data sources and sinks: the Kafka topic, CSV exports, Parquet tables and JDBC."""
