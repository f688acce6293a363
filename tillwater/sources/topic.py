"""Read the payment topic from Kafka or from Parquet files that emulate it.

All readers return the columns of ``schemas.MESSAGE_SCHEMA``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwater import schemas
from tillwater.functions.times import from_instant
from tillwater.sources.dataset import export_path
from tillwater.sources.files import Folder

# Cap the micro-batch size so that a restart during a large backlog reprocesses little data.
MAX_BATCH_MESSAGES = str(100_000_000)
MAX_BATCH_BYTES = str(16 * 2**30)

# A topic partition with more than this many messages to read is split across multiple tasks.
MESSAGES_PER_TASK = str(1_000_000)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Reading it requires the Kafka connector on Spark's classpath."""

    servers: str
    name: str = "transactions"
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream new messages. Expired offsets do not fail the query; the offset gap monitor reports them."""
        options = self.reader_options(
            startingOffsets="latest", maxOffsetsPerTrigger=MAX_BATCH_MESSAGES
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        options = self.reader_options(startingOffsets="earliest")
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def starting_at(self, offsets: Mapping[str, int]) -> "KafkaTopic":
        """Return a copy that starts new streams at the per-partition ``offsets``, or at the earliest if empty."""
        starting_offsets = json.dumps({self.name: offsets}) if offsets else "earliest"
        return replace(
            self, options={"startingOffsets": starting_offsets, **self.options}
        )

    def reader_options(self, **defaults: str) -> dict[str, str]:
        """Build the options for Spark's Kafka source. The topic's own ``options`` take precedence."""
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        read_options = {
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": MESSAGES_PER_TASK,
        }
        return {**connection_options, **read_options, **defaults, **self.options}


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a single Parquet file or by a folder that receives new Parquet files."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from all unprocessed files."""
        path = self.path
        if Folder(spark, path).is_file():
            # The file stream source accepts a folder or a glob but not a single file, so convert the name to a glob.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        rate_limit = (
            {}
            if "maxFilesPerTrigger" in self.options
            else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
        )
        return (
            spark.readStream.schema(schemas.MESSAGE_SCHEMA)
            .options(**{**rate_limit, **self.options})
            .parquet(path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch."""
        return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(self.path)


def open_exported_topic(data_dir: str) -> FileTopic:
    """Return a file-backed topic over the payment messages exported to ``data_dir``."""
    return FileTopic(export_path(data_dir, "payment_messages"))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records_df.select(
        col("offset").alias("kafka_offset"),
        col("partition").cast("long").alias("kafka_partition"),
        from_instant(col("timestamp")).alias("kafka_timestamp"),
        col("value").cast("string").alias("payload"),
    )
