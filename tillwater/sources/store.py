"""Storage layout for one deployment's tables and streaming checkpoints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwater import schemas
from tillwater.models.live import MERGE_RULES
from tillwater.sources.files import Folder
from tillwater.sources.live_tables import LiveTable
from tillwater.sources.scratch import create_scratch_folder
from tillwater.sources.tables import Table

# Partition columns and schema of each table shared by multiple jobs.
_LAYOUTS = {
    "lake_transactions": (schemas.DATE_PARTITION_COLUMNS, schemas.INGESTED_SCHEMA),
    "dead_letters": (schemas.DATE_PARTITION_COLUMNS, schemas.REJECTED_SCHEMA),
    "quarantine": (schemas.DATE_PARTITION_COLUMNS, schemas.REJECTED_SCHEMA),
    "raw_transactions": (schemas.DATE_PARTITION_COLUMNS, schemas.INGESTED_SCHEMA),
    "load_audit": ((), schemas.LOAD_AUDIT_SCHEMA),
    "export_audit": ((), schemas.EXPORT_AUDIT_SCHEMA),
    "bank_settlements": ((), schemas.BANK_SETTLEMENT_SCHEMA),
    "fact_transactions": (("transaction_date",), None),
}


@dataclass(frozen=True)
class Store:
    """A catalog of tables, each stored at ``root/<name>`` unless ``locations`` overrides its path."""

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in shared scratch space that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return self.locations.get(name) or f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.path('checkpoints')}/{stream_name}"

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
    ) -> Table:
        """Return the table ``name``. Only writers need to specify its partitioning and schema."""
        if name in MERGE_RULES:
            return LiveTable(self.spark, self.path(name), MERGE_RULES[name])
        return Table(
            self.spark, self.path(name), *_LAYOUTS.get(name, (partition_by, schema))
        )

    def table_names(self) -> list[str]:
        """Return the sorted names of all published tables."""
        candidates = {*Folder(self.spark, self.root).matching("*"), *self.locations}
        return sorted(name for name in candidates if self.table(name).version())

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the published rows."""
        return self.table(name).replace(df).read()

    def ingested(self) -> DataFrame:
        """Return the union of the lake and dead-letter tables."""
        return self.lake.read().union(
            self.dead_letters.read().select(*schemas.INGESTED_SCHEMA.names)
        )

    @property
    def lake(self) -> Table:
        """All valid ingested messages, partitioned by event date."""
        return self.table("lake_transactions")

    @property
    def dead_letters(self) -> Table:
        """All rejected messages, with their original payloads."""
        return self.table("dead_letters")

    @property
    def quarantine(self) -> Table:
        """Dead letters that were reprocessed and could not be repaired."""
        return self.table("quarantine")

    @property
    def raw(self) -> Table:
        """The warehouse's source table, loaded from the lake."""
        return self.table("raw_transactions")

    @property
    def audit(self) -> Table:
        """The load audit log, with one row per load attempt."""
        return self.table("load_audit")

    @property
    def facts(self) -> Table:
        """The fact table, with one row per transaction, partitioned by transaction date."""
        return self.table("fact_transactions")
