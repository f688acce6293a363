"""Column expressions shared by several operators. A span is a struct of ``start`` and exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` with ``value`` evaluated only once, which Spark does not guarantee inside lambdas."""
    return transform(array(value), func)[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the half-open interval ``[start, end)``."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of maximal spans."""

    def merge(boundaries: Column) -> Column:
        starts = boundaries["starts"]
        ends = boundaries["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return once(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of ``spans``, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
