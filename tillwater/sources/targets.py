"""Append-only export targets. Writes are not atomic, so a failed export may leave partial data."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillwater.sources.files import Folder


@dataclass(frozen=True)
class DatabaseTarget:
    """A relational database table. The JDBC driver must be on Spark's classpath."""

    url: str
    table: str
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The target's name in the audit log, omitting URL parts that may contain credentials."""
        sanitized_url = re.split("[?;]", re.sub("^[^?;]*@", "", self.url))[0]
        return f"{sanitized_url}/{self.table}"

    def append(self, df: DataFrame) -> None:
        """Insert ``df`` using at most ``connections`` JDBC connections, each of which commits independently."""
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        df.write.jdbc(self.url, self.table, mode="append", properties=options)

    def read(self, template_df: DataFrame) -> DataFrame:
        """Read the rows exported so far, first creating the table with the schema of ``template_df`` if needed."""
        self.append(template_df.limit(0))
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return template_df.sparkSession.read.jdbc(
            self.url, self.table, properties=options
        ).select(*template_df.columns)


@dataclass(frozen=True)
class FolderTarget:
    """A folder of plain Parquet files, for systems that load files instead of accepting connections."""

    name: str

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new Parquet files."""
        df.write.parquet(self.name, mode="append")

    def read(self, template_df: DataFrame) -> DataFrame:
        """Read the rows exported so far, using the schema of ``template_df``."""
        spark = template_df.sparkSession
        return (
            spark.read.schema(template_df.schema).parquet(self.name)
            if Folder(spark, self.name).exists()
            else template_df.limit(0)
        )
