"""Declarative column constraints for the raw and fact tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillwater.functions.payments import all_not_null
from tillwater.operators.joins import lookup_join
from tillwater.sources.store import Store


@dataclass(frozen=True)
class Constraint:
    """A data quality test on a single column.

    ``kind`` is 'not_null' (counts null rows), 'unique' (counts duplicated values) or
    'relationships' (counts rows whose value is missing from the same column of ``parent``).
    """

    relation: str
    column: str
    kind: str
    parent: str | None = None

    def __post_init__(self):
        if self.kind not in ("not_null", "unique", "relationships"):
            raise ValueError(f"Unknown kind of test: {self.kind}")
        if (self.kind == "relationships") != (self.parent is not None):
            raise ValueError(
                "A relationships test needs a parent table, and no other kind takes one."
            )


CONSTRAINTS = (
    Constraint("raw_transactions", "transaction_id", "not_null"),
    Constraint("raw_transactions", "transaction_id", "unique"),
    Constraint("raw_transactions", "customer_id", "not_null"),
    Constraint("raw_transactions", "amount", "not_null"),
    Constraint("fact_transactions", "transaction_id", "not_null"),
    Constraint("fact_transactions", "transaction_id", "unique"),
    Constraint("fact_transactions", "amount", "not_null"),
    Constraint("fact_transactions", "merchant_id", "not_null"),
    Constraint(
        "fact_transactions", "merchant_id", "relationships", parent="dim_merchants"
    ),
)


def check(
    tables: Mapping[str, DataFrame],
    constraints: Sequence[Constraint] = CONSTRAINTS,
    count_rows: bool = False,
) -> DataFrame:
    """Return one row per constraint with its failure count.

    A table's not-null tests reuse the scan of its relationships test, if any, or share a separate scan. A uniqueness
    test holds every key in memory, so no other aggregates are added to it. With ``count_rows``, tests that
    share a relationships scan also report their table's ``row_count``.
    """
    reports = []
    null_counts: dict[str, dict[Constraint, Column]] = {}
    for test in constraints:
        if test.kind == "not_null":
            null_counts.setdefault(test.relation, {})[test] = count_if(
                col(test.column).isNull()
            )
    for test in constraints:
        df = tables[test.relation]
        if test.kind == "unique":
            reports.append(
                _build_report(
                    find_duplicate_values(df, test.column), {test: F.count("*")}
                )
            )
        elif test.kind == "relationships":
            reports.append(
                _build_relationships_report(
                    df, tables[test.parent], test, null_counts.pop(test.relation, {})
                )
            )
    for relation, counts in null_counts.items():
        # Predicate pushdown skips row groups whose Parquet statistics show no nulls.
        null_rows_df = tables[relation].filter(
            ~all_not_null(*[test.column for test in counts])
        )
        reports.append(_build_report(null_rows_df, counts))
    report_df = reduce(DataFrame.union, reports).withColumn(
        "passed", col("failures") == 0
    )
    return report_df if count_rows else report_df.drop("row_count")


def check_store(
    store: Store,
    constraints: Sequence[Constraint] = CONSTRAINTS,
    opened: Mapping[str, DataFrame] | None = None,
    count_rows: bool = False,
) -> DataFrame:
    """Run ``check`` on the store's published tables, reusing the ``opened`` DataFrames to avoid relisting files."""
    opened = dict(opened or {})
    names = {
        name
        for test in constraints
        for name in (test.relation, test.parent)
        if name and name not in opened
    }
    return check(
        opened | {name: store.table(name).read() for name in names},
        constraints,
        count_rows,
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column`` with their ``count``."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .count()
        .filter(col("count") > 1)
    )


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str, flag: str | None = None
) -> DataFrame:
    """Return the rows of ``child_df`` whose non-null ``join_key`` has no match in ``parent_df``.

    If ``flag`` is set, return all rows and mark the orphans in a boolean column of that name.
    """
    parent_keys_df = parent_df.select(join_key).distinct()
    has_key = col(join_key).isNotNull()
    if flag is None:
        return lookup_join(child_df.filter(has_key), parent_keys_df, [join_key], "anti")
    joined_df = lookup_join(
        child_df, parent_keys_df.withColumn(flag, lit(False)), [join_key]
    )
    return joined_df.withColumn(flag, coalesce(flag, has_key))


def _build_relationships_report(
    child_df: DataFrame,
    parent_df: DataFrame,
    test: Constraint,
    extra_counts: Mapping[Constraint, Column],
) -> DataFrame:
    """Build the report for a relationships test and other tests whose ``extra_counts`` are additive over its keys."""

    def sum_counts(count: Column | str) -> Column:
        return coalesce(F.sum(count), lit(0))

    aliases = {
        extra_test: f"_failures_{index}"
        for index, extra_test in enumerate(extra_counts)
    }
    partial_counts = [
        count.alias(aliases[extra_test]) for extra_test, count in extra_counts.items()
    ]
    key_counts_df = child_df.groupBy(test.column).agg(
        F.count("*").alias("_rows"), *partial_counts
    )
    failures = {test: sum_counts(when(col("_is_orphan"), col("_rows")))}
    failures |= {extra_test: sum_counts(alias) for extra_test, alias in aliases.items()}
    return _build_report(
        find_orphans(key_counts_df, parent_df, test.column, flag="_is_orphan"),
        failures,
        sum_counts("_rows"),
    )


def _build_report(
    df: DataFrame,
    failures: Mapping[Constraint, Column],
    row_count: Column | None = None,
) -> DataFrame:
    results = [
        struct(
            lit(test.relation).alias("relation"),
            lit(test.column).alias("column_name"),
            lit(test.kind).alias("test_name"),
            count.alias("failures"),
            lit(row_count).cast("long").alias("row_count"),
        )
        for test, count in failures.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
