"""Amounts and rates. Money is summed as decimals or integer cents, so totals do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tillwater.schemas import MONEY, MONEY_TOTAL

# Inclusive bounds of the medium amount bucket.
MEDIUM_FROM, MEDIUM_TO = 100, 1000


def to_money(amount: Column) -> Column:
    """Round an amount half up to two decimal places, returning null on NaN or overflow."""
    return amount.try_cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Return the ``to_money`` value as integer cents, which Spark sums much faster than decimals.

    Only amounts near a half-cent tie or out of range fall back to the slower decimal cast.
    """
    cents = rint(amount * 100)
    use_fast_path = (F.abs(amount * 100 - cents) < 0.49) & (
        F.abs(cents) < 10**MONEY.precision
    )
    return when(use_fast_path, cents.cast("long")).otherwise(
        (to_money(amount) * 100).cast("long")
    )


def from_cents(cents: Column, decimal_type: DecimalType = MONEY_TOTAL) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(20,0)") * Decimal("0.01")).cast(decimal_type)


def amount_bucket(amount: Column) -> Column:
    """Bucket the unrounded amount as 'small', 'medium' or 'large'. Null and NaN amounts count as large."""
    return (
        when(amount < MEDIUM_FROM, "small")
        .when(amount <= MEDIUM_TO, "medium")
        .otherwise("large")
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def exact_mean(value: Column | str) -> Column:
    """Compute the mean of a decimal column as a double. Spark's ``avg`` keeps only six decimal places."""
    return try_divide(F.sum(value).cast("double"), F.count(value))


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded half up to two decimal places, or null if ``total`` is 0.

    Both inputs are counts. Rounding uses integer division because floating-point error can misround ties.
    """
    basis_points = call_function(
        "div", count * 20_000 + total, nullif(total * 2, lit(0))
    )
    return basis_points / 100
