"""Exact window functions over groups of any size.

A plain window sorts each group in a single task, which becomes a straggler when the data is skewed
toward one customer or merchant. ``scan_groups`` range-partitions such a group into ordered slices,
runs the window within each slice, and combines the results using one summary row per slice.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillwater.operators.joins import lookup_join
from tillwater.sources.scratch import materialize

# By default, slices are sized to give each core a few, within these limits. The setting overrides that size.
SLICE_ROWS_SETTING = "spark.tillwater.sliceRows"
_SLICES_PER_CORE = 4
_LEAST_SLICE_ROWS = 5_000
_MOST_SLICE_ROWS = 1_000_000

# The slice size grows to keep the total count within this limit, which bounds the two broadcast tables.
MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20

# Either ``scan_groups`` or ``scan_small_groups``.
Scan = Callable[..., DataFrame]


@dataclass(frozen=True)
class ScanFunction(ABC):
    """A window function that can be computed slice by slice."""

    value: Column

    @abstractmethod
    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the window expression, applied both to the rows of a slice and to the slices of a group."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate expression that summarizes a slice."""

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Combine a row's within-slice and cross-slice results."""
        return coalesce(within_slice, across_slices)


class Previous(ScanFunction):
    """The last non-null value in the preceding rows."""

    def over(self, value, keys, order):
        return last(value, ignorenulls=True).over(_preceding_rows_window(keys, order))

    def summary(self, sort_key):
        return max_by(self.value, when(self.value.isNotNull(), sort_key))


class Following(ScanFunction):
    """The first non-null value in the following rows."""

    def over(self, value, keys, order):
        # Reverse the sort order, because an unbounded following frame would be recomputed for every row.
        return last(value, ignorenulls=True).over(
            _preceding_rows_window(keys, [desc(name) for name in order])
        )

    def summary(self, sort_key):
        return min_by(self.value, when(self.value.isNotNull(), sort_key))


class SumBefore(ScanFunction):
    """The running sum of the preceding rows, or 0 if there are none."""

    def over(self, value, keys, order):
        return coalesce(F.sum(value).over(_preceding_rows_window(keys, order)), lit(0))

    def summary(self, sort_key):
        return F.sum(self.value)

    def combine(self, within_slice, across_slices):
        return within_slice + coalesce(across_slices, lit(0))


class GroupSum(ScanFunction):
    """The sum over the whole group."""

    def over(self, value, keys, order):
        window = _preceding_rows_window(keys, order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(value).over(window)

    def summary(self, sort_key):
        return F.sum(self.value)

    def combine(self, within_slice, across_slices):
        return coalesce(across_slices, within_slice)


def scan_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: ScanFunction
) -> DataFrame:
    """Add a column for each measure, partitioned by ``keys`` and sorted ascending by ``order``.

    Null keys form their own group; with no keys, all rows form one group. ``order`` must be unique within
    a group, since ties cannot be split across slices. The input is materialized eagerly to find the boundaries.
    """
    if not keys:
        return scan_groups(
            rows.withColumn("_all", lit(True)), ["_all"], order, **measures
        ).drop("_all")
    rows = materialize(rows)
    boundaries = _find_slice_boundaries(rows, keys, order)
    if boundaries is None:
        return scan_small_groups(rows, keys, order, **measures)

    slice_keys = [*keys, "_slice"]
    across_slices_df = (
        boundaries.number_slices(rows, keys, order, "inner")
        .groupBy(*slice_keys)
        .agg(
            *[
                measure.summary(struct(*order)).alias(name)
                for name, measure in measures.items()
            ]
        )
        .select(
            *slice_keys,
            *[
                m.over(col(name), keys, ["_slice"]).alias(f"_across_{name}")
                for name, m in measures.items()
            ],
        )
    )
    within_slice_df = scan_small_groups(
        boundaries.number_slices(rows, keys, order, "left"),
        slice_keys,
        order,
        **measures,
    )
    return lookup_join(within_slice_df, broadcast(across_slices_df), slice_keys).select(
        *rows.columns,
        *[
            m.combine(col(name), col(f"_across_{name}")).alias(name)
            for name, m in measures.items()
        ],
    )


def scan_small_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: ScanFunction
) -> DataFrame:
    """Compute ``scan_groups`` lazily with a plain window, for groups known to fit in a single task."""
    return rows.withColumns(
        {name: m.over(m.value, keys, order) for name, m in measures.items()}
    )


def with_scans(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, scan)``, which runs several scans whose partition keys all include ``keys``.

    For small groups, all the scans share a single shuffle by ``keys``. Large groups are processed
    separately, so only their rows incur the cost of being sliced again for each scan.
    """
    rows = materialize(rows)
    boundaries = _find_slice_boundaries(rows, keys, keys)
    if boundaries is None:
        return transform(rows.repartition(*keys), scan_small_groups)
    small_df, large_df = (
        lookup_join(rows, broadcast(boundaries.by_group), keys, how)
        for how in ("anti", "semi")
    )
    return transform(small_df.repartition(*keys), scan_small_groups).union(
        transform(large_df, scan_groups)
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """For each large group, the ordered sort key values at which a new slice starts."""

    by_group: DataFrame
    longest: int

    def number_slices(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], how: str
    ) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row.

        Groups without boundaries get null if ``how`` is left, and are dropped if it is inner.
        """
        sliced_df = lookup_join(rows, broadcast(self.by_group), keys, how)
        sliced_df = sliced_df.withColumn("_slice", when(col("_cuts").isNotNull(), 0))
        # A binary search, unrolled so that it stays in generated code and never copies the array.
        for power in reversed(range(self.longest.bit_length())):
            probe = col("_slice") + 2**power
            should_advance = try_element_at("_cuts", probe) <= struct(*order)
            sliced_df = sliced_df.withColumn(
                "_slice", when(should_advance, probe).otherwise(col("_slice"))
            )
        # The optimizer traces join keys and filters back through projections, which here would triple
        # the expression size at every step. The generator acts as an optimization barrier.
        return sliced_df.withColumn("_slice", explode(array("_slice"))).drop("_cuts")


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    """Sample slice boundaries from materialized ``rows``. Return None if every group fits in one slice."""
    row_count = rows.count()
    rows_per_slice = _get_rows_per_slice(rows.sparkSession, row_count)
    if row_count <= rows_per_slice:
        return None
    # Sampling only determines the boundaries. The result is the same for any choice of boundaries.
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries_df = materialize(
        rows.select(*keys, struct(*order).alias("_cut"))
        .sample(stride / rows_per_slice, seed=0)
        .withColumn(
            "_number", row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .filter(col("_number") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )
    max_boundaries = boundaries_df.agg(F.max(size("_cuts"))).first()[0]
    return _SliceBoundaries(boundaries_df, max_boundaries) if max_boundaries else None


def _get_rows_per_slice(spark: SparkSession, row_count: int) -> int:
    balanced_size = row_count // (
        _SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    target_size = spark.conf.get(SLICE_ROWS_SETTING, None) or min(
        max(balanced_size, _LEAST_SLICE_ROWS), _MOST_SLICE_ROWS
    )
    return max(int(target_size), math.ceil(row_count / MAX_SLICES))


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
