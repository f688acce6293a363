"""Payment analytics on Spark: ingest a topic of JSON events into a data lake and build a warehouse and fraud reports."""

__version__ = "0.1.0"
