"""Customer history (SCD Type 2) and change data capture for the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillwater.functions.payments import all_not_null
from tillwater.models.marts import FACT_COLUMNS
from tillwater.models.staging import timed_payments
from tillwater.operators.ordered import (
    Following,
    GroupSum,
    Previous,
    Scan,
    SumBefore,
    with_scans,
)

# Fact columns whose old and new values are included in the change feed.
CHANGE_REPORT_COLUMNS = ("is_successful", "amount", "is_fraud", "transaction_date")


def customer_versions(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name and email, with exactly one current version each.

    A new version starts at each payment whose name or email differs from the customer's previous payment.
    """
    payments = timed_payments(
        raw,
        "customer_id",
        "customer_name",
        "customer_email",
        where=all_not_null("customer_id"),
    )
    return with_scans(payments, ["customer_id"], _build_versions)


def _build_versions(paid: DataFrame, scan: Scan) -> DataFrame:
    partition_cols = ["customer_id"]
    order_cols = ["transaction_timestamp", "transaction_id"]
    tracked_attributes = struct("customer_name", "customer_email")
    version_starts = scan(
        paid,
        partition_cols,
        order_cols,
        earlier=Previous(tracked_attributes),
        position=SumBefore(lit(1)),
        end=GroupSum(lit(1)),
    ).filter(~tracked_attributes.eqNullSafe(col("earlier")))
    versions = scan(
        version_starts.drop("earlier"),
        partition_cols,
        order_cols,
        versions_before=SumBefore(lit(1)),
        successor=Following(struct("transaction_timestamp", "position")),
    )
    return versions.select(
        "customer_id",
        (col("versions_before") + 1).cast("int").alias("version_no"),
        "customer_name",
        "customer_email",
        col("transaction_timestamp").alias("valid_from"),
        col("successor.transaction_timestamp").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
        (coalesce("successor.position", "end") - col("position")).alias("transactions"),
    )


def fact_changes(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the transactions inserted or updated between two snapshots of the fact table.

    A row that differs only in ``ingestion_timestamp`` is a redelivery and is not reported as a change.
    """
    tracked_values = struct(
        *[
            name
            for name in FACT_COLUMNS
            if name not in ("transaction_id", "ingestion_timestamp")
        ]
    )
    joined = new_facts.select("transaction_id", tracked_values.alias("new")).join(
        old_facts.select("transaction_id", tracked_values.alias("old")),
        "transaction_id",
        "left",
    )
    return joined.filter(~col("new").eqNullSafe(col("old"))).select(
        "transaction_id",
        when(col("old").isNull(), "insert").otherwise("update").alias("change_type"),
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in CHANGE_REPORT_COLUMNS
            for side in ("old", "new")
        ],
    )
